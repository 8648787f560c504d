"""The booking join chain, the winning row per booking, the label and the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.operators import bookings as B
from dockflow.plans import booking_joins as BJ
from dockflow.plans import punctuality_reports as PR
from dockflow.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same, canonical, duck

SQL_CHECKED = [
    (BJ.booking_carrier_join, BJ.BOOKING_CARRIER_JOIN_SQL),
    (BJ.booking_order_join, BJ.BOOKING_ORDER_JOIN_SQL),
    (BJ.booking_candidate_rows, BJ.BOOKING_CANDIDATE_ROWS_SQL),
    (BJ.latest_row_per_booking, BJ.LATEST_ROW_PER_BOOKING_SQL),
    (BJ.complete_outbound_bookings, BJ.COMPLETE_OUTBOUND_BOOKINGS_SQL),
    (BJ.punctuality_class, BJ.PUNCTUALITY_CLASS_SQL),
    (BJ.punctuality_hour_buckets, BJ.PUNCTUALITY_HOUR_BUCKETS_SQL),
    (BJ.booking_join_fanout, BJ.BOOKING_JOIN_FANOUT_SQL),
    (BJ.order_labels_via_link, BJ.ORDER_LABELS_VIA_LINK_SQL),
    (BJ.carrier_day_windows, BJ.CARRIER_DAY_WINDOWS_SQL),
    (PR.carrier_punctuality_counts, PR.CARRIER_PUNCTUALITY_COUNTS_SQL),
    (PR.top_late_carriers, PR.TOP_LATE_CARRIERS_SQL),
    (PR.dock_hour_load, PR.DOCK_HOUR_LOAD_SQL),
    (PR.carrier_monthly_punctuality, PR.CARRIER_MONTHLY_PUNCTUALITY_SQL),
    (PR.punctuality_by_start_hour, PR.PUNCTUALITY_BY_START_HOUR_SQL),
    (PR.punctuality_by_category, PR.PUNCTUALITY_BY_CATEGORY_SQL),
    (PR.weekend_punctuality, PR.WEEKEND_PUNCTUALITY_SQL),
    (PR.empirical_slot_probabilities, PR.EMPIRICAL_SLOT_PROBABILITIES_SQL),
    (PR.carrier_rolling_late_rate, PR.CARRIER_ROLLING_LATE_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_winner_is_a_tied_best_candidate_on_odd_rows(spark, odd):
    """With repeated keys whose rows differ, any tied-best candidate may win."""
    ours = BJ.latest_row_per_booking(spark, odd).toPandas()
    con = duck(odd)
    best = con.execute(f"""
        SELECT * FROM ({BJ.BOOKING_CANDIDATE_ROWS_SQL})
        QUALIFY rank() OVER (PARTITION BY id_1
                             ORDER BY changeddate DESC NULLS LAST, carrier_id, order_id) = 1
    """).df()
    assert ours["id_1"].is_unique
    assert set(ours["id_1"]) == set(best["id_1"])
    cols = ["id_1", "carrier_id", "order_id", "startdate", "palletamount", "handling", "duration",
            "code", "name", "productcategory", "loadingpta", "punctuality", "changeddate"]
    allowed = set(canonical(best[cols]))
    for row in canonical(ours[cols]):
        assert row in allowed


def _frames(spark, bookings, carriers, orders, sc, so):
    return (spark.createDataFrame(bookings, TABLE_SCHEMAS["slotbooking"]),
            spark.createDataFrame(carriers, TABLE_SCHEMAS["carrier"]),
            spark.createDataFrame(orders, TABLE_SCHEMAS["transport_order"]),
            spark.createDataFrame(sc, TABLE_SCHEMAS["slotbooking_carrier"]),
            spark.createDataFrame(so, TABLE_SCHEMAS["slotbooking_order"]))


BIG = 10_000_000_000_000_000  # ids above 2**53, as in the exports
T0 = dt.datetime(2025, 3, 3, 8, 0)


def test_fanout_then_one_winner_and_no_fallback(spark):
    """One booking with 2 carriers and 3 orders gives 6 candidates and 1 winner;
    a booking whose latest row is incomplete is dropped, not replaced."""
    b1, b2 = BIG + 1, BIG + 2
    c1, c2 = 2 * BIG + 1, 2 * BIG + 2
    o = [3 * BIG + i for i in range(5)]
    frames = _frames(
        spark,
        [(b1, T0, 10, "E02_OUTBOUND", 45.0, None, None), (b2, T0, 10, "E02_OUTBOUND", 45.0, None, None)],
        [(c1, "C1", "One"), (c2, "C2", "Two")],
        [(o[0], "DRY", T0, 10.0, T0), (o[1], "DRY", T0, 20.0, T0 + dt.timedelta(days=1)),
         (o[2], "DRY", T0, 30.0, None),
         (o[3], "DRY", T0, None, T0 + dt.timedelta(days=2)), (o[4], "DRY", T0, 5.0, T0)],
        [(b1, c2), (b1, c1), (b2, c1), (None, c1), (b1, None)],
        [(b1, o[0]), (b1, o[1]), (b1, o[2]), (b2, o[3]), (b2, o[4])])
    cand = B.booking_candidate_rows(*frames)
    assert cand.where(F.col("id_1") == b1).count() == 6
    latest = {r["id_1"]: r for r in B.latest_row_per_booking(*frames).collect()}
    assert latest[b1]["carrier_id"] == c1 and latest[b1]["order_id"] == o[1]
    assert latest[b2]["order_id"] == o[3]
    kept = [r["id_1"] for r in B.complete_outbound(B.latest_row_per_booking(*frames)).collect()]
    assert kept == [b1]


def test_ids_stay_distinct_above_two_to_the_53(spark):
    frames = _frames(
        spark,
        [(BIG, T0, 1, "E02_OUTBOUND", 30.0, None, None), (BIG + 1, T0, 1, "E02_OUTBOUND", 30.0, None, None)],
        [(2 * BIG, "C", "N")], [(3 * BIG, "X", T0, 0.0, T0)],
        [(BIG, 2 * BIG), (BIG + 1, 2 * BIG)], [(BIG, 3 * BIG), (BIG + 1, 3 * BIG)])
    ids = sorted(r["id_1"] for r in B.latest_row_per_booking(*frames).collect())
    assert ids == [BIG, BIG + 1]


# punctuality, duration, hour bucket, class -- worked out from the labelling rule
LABEL_CASES = [
    (-61, 45, -2, -1), (-1, 45, -1, -1), (-0.5, 45, 0, 0), (0, 45, 0, 0), (0.5, 45, 0, 0),
    (1, 45, -1, -1), (44.5, 45, -1, -1), (45, 45, 0, 0), (104.5, 45, 0, 0), (105, 45, 1, 1),
    (105, 45.5, 0, 0), (104, 44.5, 1, 1), (6000, 45, 99, 1),
]


def test_label_edge_cases(spark):
    rows = [(i, float(p), float(d)) for i, (p, d, _, _) in enumerate(LABEL_CASES)]
    df = spark.createDataFrame(rows, "id_1 long, punctuality double, duration double")
    got = {r["id_1"]: (r["hour_bucket"], r["punctuality_class"]) for r in B.with_label(df).collect()}
    for i, (_, _, bucket, cls) in enumerate(LABEL_CASES):
        assert got[i] == (bucket, cls), LABEL_CASES[i]


def test_hour_bucket_range_filter_on_unclamped_values(spark, sf01):
    narrow = BJ.punctuality_hour_buckets(spark, sf01, lo=-1, hi=1)
    assert narrow.where((F.col("hour_bucket") < -1) | (F.col("hour_bucket") > 1)).count() == 0
    assert narrow.count() < BJ.punctuality_hour_buckets(spark, sf01).count()


def test_same_result_after_repartitioning(spark, sf001):
    from dockflow.plans.common import booking_tables
    t = booking_tables(spark, sf001)
    base = B.labelled_bookings(*[t[n] for n in ("slotbooking", "carrier", "transport_order",
                                                "slotbooking_carrier", "slotbooking_order")])
    shuffled = B.labelled_bookings(*[t[n].repartition(7) for n in (
        "slotbooking", "carrier", "transport_order", "slotbooking_carrier", "slotbooking_order")])
    cols = ["id_1", "punctuality_class", "code", "productcategory"]
    assert sorted(base.select(cols).collect()) == sorted(shuffled.select(cols).collect())


def test_approximate_reports_within_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(f"""
        SELECT CAST(b.startdate AS DATE), count(DISTINCT c.id) FROM slotbooking_carrier l
        JOIN slotbooking b ON l.slotbooking_id = b.id JOIN carrier c ON l.carrier_id = c.id
        WHERE b.startdate IS NOT NULL GROUP BY 1""").fetchall())
    approx = {r["day"]: r["carriers"] for r in PR.approx_distinct_carriers_per_day(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (1 if n < 20 else 0.05 * n)
    q = PR.punctuality_quantiles_by_carrier(spark, sf01).toPandas()
    from dockflow.plans.booking_joins import LABELLED_BOOKINGS_SQL
    lab = con.execute(f"SELECT code, punctuality FROM ({LABELLED_BOOKINGS_SQL})").df()
    for _, row in q.iterrows():
        vals = sorted(lab.loc[lab.code == row.code, "punctuality"])
        n = len(vals)
        assert row.bookings == n
        for col, qq in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            exact_rank = next(i for i, v in enumerate(vals) if (i + 1) >= qq * n)
            ranks = [i for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_bookings_sorted_is_a_ranked_permutation(spark, sf01):
    got = BJ.bookings_sorted(spark, sf01).toPandas()
    assert sorted(got["sort_rank"]) == list(range(1, len(got) + 1))
    ordered = got.sort_values("sort_rank")
    key = list(zip(ordered["id_1"],
                   [(-v.value if v == v and v is not None else float("inf")) for v in ordered["changeddate"]],
                   ordered["carrier_id"], ordered["order_id"]))
    assert all(a <= b for a, b in zip(key, key[1:]))


def test_fanout_counts_the_candidate_rows(spark, sf01):
    fan = BJ.booking_join_fanout(spark, sf01)
    total = fan.agg(F.sum("candidate_rows")).collect()[0][0]
    assert total == BJ.booking_candidate_rows(spark, sf01).count()
    assert fan.where(F.col("candidate_rows") != F.col("carrier_rows") * F.col("order_rows")).count() == 0
