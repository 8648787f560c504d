"""Linked bookings, links between CSV files and shift plans, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.operators.shifts import on_duty, shift_starts
from dockflow.plans import booking_groups as BG
from dockflow.plans import csv_exports as CX
from dockflow.plans import dock_use as DU
from dockflow.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same, canonical, duck


def groups_by_hand(bookings: set, orders: set, links: set) -> dict:
    """Every booking's group, by merging sets."""
    group = {b: {b} for b in bookings}
    links = {(b, o) for b, o in links if b in bookings and o in orders}
    first: dict = {}
    for b, o in links:
        one, other = group[first.setdefault(o, b)], group[b]
        if one is not other:
            if len(one) < len(other):
                one, other = other, one
            one |= other
            for member in other:
                group[member] = one
    tied: dict = {}
    for o, b in first.items():
        tied[min(group[b])] = tied.get(min(group[b]), 0) + 1
    roots = {id(g): min(g) for g in group.values()}
    return {b: (roots[id(g)], len(g), tied.get(roots[id(g)], 0)) for b, g in group.items()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_booking_groups_match_merged_sets(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    ids = [{r[0] for r in con.execute(f"SELECT id FROM {t}").fetchall()} for t in ("slotbooking", "transport_order")]
    links = set(con.execute("SELECT slotbooking_id, order_id FROM slotbooking_order").fetchall())
    rows = BG.linked_booking_groups(spark, data_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == groups_by_hand(*ids, links) and len(rows) == len(ids[0])


def test_long_chains_and_loose_ends(spark):
    n = 40
    bookings = [(i,) for i in [*range(n), 7, 99]]
    # Made-up links: each order ties two neighbours; others have no booking, no order or nulls.
    links = [(i + d, 1000 + i) for i in range(n - 1) for d in (0, 1)] + [(99, 5), (500, 1001), (99, None), (None, 1000)]
    got = BG.booking_groups(spark.createDataFrame(bookings, "id long"), spark.range(1000, 1100),
                            spark.createDataFrame(links, "slotbooking_id long, order_id long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0, n, n - 1) for i in range(n)} | {(99, 99, 1, 0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_links_match_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(CX.export_link_discovery(spark, data_dir), CX.EXPORT_LINK_DISCOVERY_SQL, data_dir)


def test_export_links_compare_exact_text(spark, tmp_path):
    # Made-up files: 'ref' holds one id twice, one with a leading zero, one null and one unknown id.
    files = {"ids.csv": ["id,kind", "12345678901234567,a", "12345678901234569,a"],
             "refs.csv": ["n,ref", "1,12345678901234567", "2,12345678901234567", "3,012345678901234569", "4,", "5,x"],
             "empty.csv": ["id"]}
    rows = [("d", name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["csv_export"]).write.parquet(f"{tmp_path}/csv_export.parquet")
    got = CX.export_link_discovery(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("d", "refs.csv", 2, "ref", "ids.csv", 1, "id", 3, 1, 2)]


def fewest_shifts(needed: list[int]) -> int:
    """The largest need of hours of which no two can share a worker: no schedule has fewer shifts, the best has as many."""
    best = [0] * 25
    for h in range(23, -1, -1):
        apart = min(h, 16) + 8
        best[h] = max(best[h + 1], needed[h] + best[min(apart, 24)])
    return best[0]


def test_shifts_are_the_fewest(spark):
    rng = np.random.default_rng(5)
    needs = [[int(x) for x in rng.integers(0, top, 24) * (rng.random(24) < share)]
             for top in (2, 5, 1000) for share in (0.1, 0.5, 1) for _ in range(40)]
    starts = shift_starts(F.col("needed"))
    for r in spark.createDataFrame([(n,) for n in needs], "needed array<long>").select(
            "needed", starts.alias("starts"), on_duty(starts).alias("on_duty")).collect():
        assert len(r["starts"]) == 24 and sum(r["starts"][17:]) == 0 and min(r["starts"]) >= 0
        assert r["on_duty"] == [sum(r["starts"][max(h - 7, 0):h + 1]) for h in range(24)]
        assert all(d >= n for d, n in zip(r["on_duty"], r["needed"]))
        assert sum(r["starts"]) == fewest_shifts(r["needed"])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shift_plan_needs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = DU.dock_shift_plan(spark, data_dir).toPandas()
    want = duck(data_dir).execute(DU.HOURLY_NEED_SQL).df()
    assert canonical(got[["day", "hour", "needed"]]) == canonical(want)
    assert (got["on_duty"] >= got["needed"]).all()
