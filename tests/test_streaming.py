"""Incremental jobs: restart without double counting, upserts and deletions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dockflow.plans import punctuality_reports as PR
from dockflow.plans.common import booking_tables, labelled
from dockflow.operators import assignment as A
from dockflow.sources.tables import TABLE_SCHEMAS, read_stream, read_table, read_tables
from dockflow.streaming import dock_load, labels, plan_status
from dockflow.streaming.refresh import FeatureRefresh


def _halves(df):
    marked = df.withColumn("__h", F.abs(F.hash(*df.columns)) % 2)
    return marked.where("__h = 0").drop("__h"), marked.where("__h = 1").drop("__h")


def _folder_stream(spark, folder, name):
    """A stream over every parquet file below ``folder``."""
    return (spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("recursiveFileLookup", "true").parquet(folder))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dock_load_stream_restarts_without_double_counting(spark, sf001):
    src, job = tempfile.mkdtemp(), tempfile.mkdtemp()
    first, second = _halves(read_table(spark, sf001, "slotbooking"))
    first.write.parquet(f"{src}/part-1")
    dock_load.update(read_stream(spark, f"{src}/part-1", "slotbooking", glob="*.parquet"), job)
    # The second arrival repeats the first file's rows: they must count once.
    first.unionByName(second).write.parquet(f"{src}/part-2")
    dock_load.update(_folder_stream(spark, src, "slotbooking"), job)
    got = dock_load.current(spark, job)
    want = PR.dock_hour_load_of(read_table(spark, sf001, "slotbooking"))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_plan_status_stream_matches_batch(spark, sf001):
    src, job = tempfile.mkdtemp(), tempfile.mkdtemp()
    req = read_table(spark, sf001, "truck_request")
    first, second = _halves(req)
    first.write.parquet(f"{src}/a")
    plan_status.update(_folder_stream(spark, src, "truck_request"), job)
    second.write.parquet(f"{src}/b")
    plan_status.update(_folder_stream(spark, src, "truck_request"), job)
    got = plan_status.current(spark, job)
    want = A.plan_status(A.validate_requests(req))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_label_stream_matches_batch_with_late_orders(spark, sf001):
    src, job = tempfile.mkdtemp(), tempfile.mkdtemp()
    t = booking_tables(spark, sf001)
    o1, o2 = _halves(t["transport_order"])
    l1, l2 = _halves(t["slotbooking_order"])
    o1.write.parquet(f"{src}/orders/1")
    l2.write.parquet(f"{src}/links/1")

    def run():
        labels.update(_folder_stream(spark, f"{src}/orders", "transport_order"),
                      _folder_stream(spark, f"{src}/links", "slotbooking_order"), job,
                      t["slotbooking"], t["carrier"], t["slotbooking_carrier"])

    run()
    o2.write.parquet(f"{src}/orders/2")
    l1.write.parquet(f"{src}/links/2")
    run()
    run()  # nothing new: no change
    got = labels.current(spark, job)
    want = labelled(spark, sf001)
    assert got.count() == want.count()
    assert _rows(got.select("id_1", "punctuality_class")) == _rows(want.select("id_1", "punctuality_class"))

    # Made up: a newer order without a category removes one booking, one two hours late relabels another.
    gone, late = [r["id_1"] for r in want.select("id_1").orderBy("id_1").limit(2).collect()]
    new = dt.datetime(2030, 1, 1)
    spark.createDataFrame([(BIG + 1, None, new, 5.0, new), (BIG + 2, "DRY", new, 2000.0, new)],
                          TABLE_SCHEMAS["transport_order"]).write.parquet(f"{src}/orders/3")
    spark.createDataFrame([(gone, BIG + 1), (late, BIG + 2)],
                          TABLE_SCHEMAS["slotbooking_order"]).write.parquet(f"{src}/links/3")
    run()
    before, now = ({r["id_1"]: r["punctuality_class"] for r in df.collect()} for df in (want, labels.current(spark, job)))
    del before[gone]
    assert now == before | {late: 1}


def test_label_stream_pairs_late_rows_once_and_keeps_none_in_memory(spark, sf001):
    arrived = spark.createDataFrame(
        [("order", None, 1, 0), ("link", 10, 1, 0), ("link", 20, 2, 0), ("order", None, 2, 1), ("link", 30, 1, 1),
         ("link", 40, 2, 1), ("link", 50, 3, 1)], "kind string, slotbooking_id long, order_id long, batch_id int")
    for c in ("productcategory", "loadingpta", "punctuality", "changeddate"):
        arrived = arrived.withColumn(c, F.lit(None).cast(TABLE_SCHEMAS["transport_order"][c].dataType))
    pairs = [_rows(labels.new_pairs(arrived.where(f"batch_id <= {b}"), b).select("slotbooking_id", "order_id"))
             for b in (0, 1)]
    assert pairs == [[(10, 1)], [(20, 2), (30, 1), (40, 2)]]
    job = tempfile.mkdtemp()
    labels.booking_label_stream(spark, sf001, job)
    assert os.path.isdir(f"{job}/checkpoint/commits") and not os.path.exists(f"{job}/checkpoint/state")


BIG = 10_000_000_000_000_000
T0 = dt.datetime(2025, 5, 5, 9, 0)


def test_refresh_upserts_deletes_and_ignores_replays(spark, sf001):
    root = tempfile.mkdtemp()
    refresh = FeatureRefresh(spark, root)
    tables = read_tables(spark, sf001, "slotbooking", "carrier", "transport_order",
                         "slotbooking_carrier", "slotbooking_order")
    halves = {n: _halves(df) for n, df in tables.items()}
    assert refresh.merge(1, {n: h[0] for n, h in halves.items()})
    assert refresh.merge(2, {n: h[1] for n, h in halves.items()})
    assert not refresh.merge(2, {n: h[1] for n, h in halves.items()})
    got = refresh.current()
    want = labelled(spark, sf001)
    assert _rows(got.select("id_1", "punctuality_class", "duration")) == _rows(
        want.select("id_1", "punctuality_class", F.col("duration_rounded").alias("duration")))

    # Made-up later batch: a newer order without punctuality removes one booking,
    # a newer order with a large delay relabels another.
    pair = want.orderBy("id_1").limit(2).collect()
    later = T0.replace(year=2027)
    new_orders = spark.createDataFrame(
        [(5 * BIG + 1, "DRY", T0, None, later), (5 * BIG + 2, "DRY", T0, 9000.0, later)],
        TABLE_SCHEMAS["transport_order"])
    new_links = spark.createDataFrame([(pair[0]["id_1"], 5 * BIG + 1), (pair[1]["id_1"], 5 * BIG + 2)],
                                      TABLE_SCHEMAS["slotbooking_order"])
    assert refresh.merge(3, {"transport_order": new_orders, "slotbooking_order": new_links})
    now = {r["id_1"]: r for r in refresh.current().collect()}
    assert pair[0]["id_1"] not in now
    assert now[pair[1]["id_1"]]["punctuality_class"] == 1
    assert len(now) == want.count() - 1


def test_continuous_mode_returns_a_running_query(spark, sf001):
    src, job = tempfile.mkdtemp(), tempfile.mkdtemp()
    read_table(spark, sf001, "slotbooking").write.parquet(f"{src}/a")
    query = dock_load.update(_folder_stream(spark, src, "slotbooking"), job, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    want = PR.dock_hour_load_of(read_table(spark, sf001, "slotbooking"))
    got = dock_load.current(spark, job)
    assert _rows(got) == _rows(want.select(*got.columns))
