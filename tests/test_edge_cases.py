"""Cases with hand-worked results: CSV quoting, dock splitting, ranks, resumed streams, refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.operators import assignment as A
from dockflow.operators import csv_lines as CL
from dockflow.operators.ordering import global_rank
from dockflow.sources.tables import TABLE_SCHEMAS
from dockflow.streaming import dock_load
from dockflow.streaming.refresh import FeatureRefresh


def fields(spark, line):
    df = spark.createDataFrame([("d", "f.csv", 1, line)], TABLE_SCHEMAS["csv_export"])
    row = CL.csv_lines(df).select("well_formed", F.transform("raw_fields", CL.unquote_field)).first()
    return row[0], row[1]


@pytest.mark.parametrize("line, good, want", [
    ('1,say "b,c" now', True, ["1", 'say "b,c" now']),
    ('1,5" pipe', False, None),
    ('"a ""b"", c",,x', True, ['a "b", c', "", "x"]),
    ('"a\rb\x85c",2', True, ["a\rb\x85c", "2"]),
    ("\"" + "x,y" * 30_000 + "\",z", True, ["x,y" * 30_000, "z"]),
])
def test_fields_split_outside_quotes(spark, line, good, want):
    well_formed, got = fields(spark, line)
    assert well_formed == good
    assert want is None or got == want


def test_a_day_with_more_than_one_dock_of_demand_is_spread(spark):
    requests = spark.range(400).select(
        F.when(F.col("id") < 390, "busy").otherwise("calm").alias("plan_id"),
        F.col("id").cast("string").alias("truck_id"), (F.col("id") % 5 + 1).cast("int").alias("capacity"))
    docks = A.split_over_docks(requests).groupBy("plan_id").agg(
        F.sum("capacity").alias("need"), F.count("*").alias("n")).collect()
    assert max(r["need"] for r in docks) <= A.CELLS
    assert sum(r["n"] for r in docks) == 400
    assert len([r for r in docks if r["plan_id"].startswith("busy/")]) <= 390 * 3 // 68 + 1


def test_ranks_are_unique_with_other_columns(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 1000).alias("k"), F.col("id").alias("payload"))
    ranked = global_rank(rows, [F.col("k")], start=0)
    got = ranked.agg(F.countDistinct("row_index"), F.min("row_index"), F.max("row_index")).first()
    assert tuple(got) == (300_000, 0, 299_999)


def booking(i, start=dt.datetime(2025, 3, 3, 8), pallets=5, handling="E02_OUTBOUND"):
    return (i, start, pallets, handling, 60.0, "COMPLETED", None)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_files_and_folders_and_resumes(spark, tmp_path, parts):
    rows = spark.createDataFrame([booking(i) for i in range(6)], TABLE_SCHEMAS["slotbooking"])
    rows.repartition(parts).write.parquet(f"{tmp_path}/slotbooking.parquet")
    job = f"{tmp_path}/job"
    first = dock_load.dock_hour_load_stream(spark, str(tmp_path), job)
    assert first.agg(F.sum("bookings")).first()[0] == 6
    more = spark.createDataFrame([booking(9)], TABLE_SCHEMAS["slotbooking"])
    more.write.mode("append").parquet(f"{tmp_path}/slotbooking.parquet")
    again = dock_load.dock_hour_load_stream(spark, str(tmp_path), job)
    assert again.agg(F.sum("bookings")).first()[0] == 7


def test_later_batches_remove_bookings_that_stop_qualifying(spark, tmp_path):
    day = dt.datetime(2025, 3, 3, 8)
    make = lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    refresh = FeatureRefresh(spark, str(tmp_path / "table"))
    refresh.merge(1, {
        "slotbooking": make("slotbooking", [booking(1), booking(2), booking(3)]),
        "carrier": make("carrier", [(7, "C1", "One")]),
        "transport_order": make("transport_order", [(10, "DRY", day, 5.0, day)]),
        "slotbooking_carrier": make("slotbooking_carrier", [(i, 7) for i in (1, 2, 3)]),
        "slotbooking_order": make("slotbooking_order", [(i, 10) for i in (1, 2, 3)])})
    assert {r["id_1"] for r in refresh.current().collect()} == {1, 2, 3}
    refresh.merge(2, {"slotbooking": make("slotbooking", [booking(1, handling="E01_INBOUND"),
                                                          booking(2, pallets=None)])})
    assert {r["id_1"] for r in refresh.current().collect()} == {3}
