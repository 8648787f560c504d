"""Plans with several docks, closed hours and first-come planning, against enumeration."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.operators import assignment as A
from dockflow.operators import plan_variants as V
from dockflow.operators.slot_flow import SlotFlow
from dockflow.plans import plan_variants as PV
from dockflow.sources.tables import TABLE_SCHEMAS, read_table


def brute_force(scores: np.ndarray, demand, room) -> float | None:
    """The best total over all ways to give each truck its cells; None if there is none."""
    best = None

    def go(t: int, left: tuple, total: float) -> None:
        nonlocal best
        if t == len(demand):
            best = total if best is None else max(best, total)
            return
        for pick in itertools.combinations([c for c, r in enumerate(left) if r > 0], demand[t]):
            go(t + 1, tuple(r - (c in pick) for c, r in enumerate(left)), total + scores[t, list(pick)].sum())

    go(0, tuple(room), 0.0)
    return best


CASES = st.integers(1, 4).flatmap(lambda n: st.tuples(
    st.lists(st.integers(0, 3), min_size=n, max_size=n), st.lists(st.integers(0, 3), min_size=4, max_size=4),
    st.lists(st.lists(st.integers(0, 4), min_size=4, max_size=4), min_size=n, max_size=n)))


@settings(max_examples=150, deadline=None)
@given(CASES)
def test_flow_matches_brute_force(case):
    demand, room, grid = case
    scores = np.array(grid) / 30
    flow, want = SlotFlow(scores, room), brute_force(scores, demand, room)
    assert flow.fill(demand) == (want is not None)
    if want is None:
        return
    assert abs(flow.total() - want) < 1e-9
    assert (flow.held.sum(axis=1) == demand).all() and (flow.held.sum(axis=0) <= room).all()
    for closed in ([0], [1, 2]):
        left = brute_force(scores, demand, [0 if c in closed else r for c, r in enumerate(room)])
        got = flow.total_without(closed)
        assert got is None if left is None else abs(got - left) < 1e-9


def _matrix(seed: int) -> list[list[float]]:
    return (np.random.default_rng(seed).integers(0, 31, (24, 3)) / 30).tolist()


def test_dock_status_finds_plans_that_only_fit_in_total(spark):
    # Made-up sites. "deep" has 140 docks, all in two cells, so a truck that wants three cells can't have them.
    closed = {(h, p) for h in range(24) for p in (-1, 0, 1)}
    docks = [("deep", h, p, 70 if (h, p) in ((0, 0), (5, 1)) else -1 if h % 2 else 0) for h, p in sorted(closed)]
    docks += [("wide", 3, 0, 2), ("wide", 4, 0, None)]
    site_dock = spark.createDataFrame(docks, TABLE_SCHEMAS["site_dock"])
    wants = {"deep/a": [3], "deep/b": [2, 2, 1], "deep": [1] * 140, "deep/c": [1] * 141, "wide/a": [36, 37],
             "wide/b": [37, 37], "wide/c": [72, 1], "other/a": [72], "other/b": [73], "other/c": [0], "wide/d": [1, -1]}
    rows = [(plan, f"t{i}", 30, n, None, _matrix(i)) for plan, sizes in wants.items() for i, n in enumerate(sizes)]
    validated = A.validate_requests(spark.createDataFrame(rows, TABLE_SCHEMAS["truck_request"]))
    status = V.dock_plan_status(validated, site_dock)
    got = {r["plan_id"]: r["status"] for r in status.collect()}
    good = {"deep/b", "deep", "wide/a", "wide/c", "other/a", "other/c"}
    assert got == {p: "feasible" if p in good else "infeasible" for p in wants} | {"wide/d": "invalid"}
    cells = V.assign_docks(A.plan_trucks(validated, status), status)
    assert {r["plan_id"]: r["count"] for r in cells.groupBy("plan_id").count().collect()} == {
        p: sum(wants[p]) for p in good - {"other/c"}}


def test_multi_dock_assignment_keeps_all_limits(spark, odd):
    cells = PV.multi_dock_slot_assignment(spark, odd)
    validated = A.validate_requests(read_table(spark, odd, "truck_request"))
    status = V.dock_plan_status(validated, read_table(spark, odd, "site_dock"))
    trucks = A.plan_trucks(validated, status)
    got = cells.groupBy("plan_id", "truck_id").agg(F.count("*").alias("n"), F.count_distinct("hour", "period").alias("cells"))
    assert trucks.join(got, ["plan_id", "truck_id"], "left").where("NOT (n <=> capacity AND cells <=> capacity)").isEmpty()
    full = cells.groupBy("plan_id", (F.col("hour") * 3 + F.col("period") + 1).alias("cell")).count().join(status, "plan_id")
    assert full.where("count > room[cell]").isEmpty()


def _validated(spark, data_dir):
    validated = A.validate_requests(read_table(spark, data_dir, "truck_request"))
    return validated, A.plan_status(validated)


def test_first_come_by_hand():
    # Made-up trucks; the score tells which cell was taken.
    scores = np.stack([np.arange(72.0)] * 4)
    assert V.first_come_total(scores[:1], [4], [5]) == 15 + 16 + 17 + 12
    assert V.first_come_total(scores[:2], [3, 2], [None, 0]) == 0 + 1 + 2 + 3 + 4
    assert V.first_come_total(scores[:3], [3, 3, 1], [23, 23, 23]) == sum(range(66, 72)) + 63


def test_first_come_never_beats_the_best(spark, odd):
    got = PV.first_come_plan_comparison(spark, odd).toPandas()
    assert len(got) and got["plan_id"].is_unique
    assert (got["first_come_total"] <= got["best_total"] + 1e-9).all() and (got["best_total"] > 0).any()
