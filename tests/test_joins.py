"""Generic joins and the CSV file reader."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from dockflow.operators.joins import join_left_wins, join_three, link_join, pair_by_id
from dockflow.sources.csv_files import CORRUPT, read_export_csv


def test_link_join_suffixes_and_drops_null_keys(spark):
    link = spark.createDataFrame([(1, 10), (None, 10), (2, 99)], "a_id long, b_id long")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, name string")
    b = spark.createDataFrame([(10, "z")], "id long, name string")
    out = link_join(link, a, b, "a_id", "b_id")
    assert set(out.columns) >= {"id_1", "id_2", "name_1", "name_2", "a_id", "b_id"}
    assert [(r["id_1"], r["id_2"]) for r in out.collect()] == [(1, 10)]


def test_join_three_suffixes(spark):
    t1 = spark.createDataFrame([(1, 7, "p")], "id long, other long, v string")
    t2 = spark.createDataFrame([(1, "q")], "id long, v string")
    t3 = spark.createDataFrame([(7, "r")], "id long, v string")
    out = join_three(t1, t2, t3, ("id", "id"), ("other", "id"))
    row = out.collect()[0].asDict()
    # Only names that clash are suffixed: id and v of t3 meet id_1, id_2, v_1, v_2.
    assert (row["v_1"], row["v_2"], row["v"], row["other"]) == ("p", "q", "r", 7)
    t4 = spark.createDataFrame([(7, "s")], "other long, v_1 string")
    row = join_three(t1, t2, t4, ("id", "id"), ("other", "other")).collect()[0].asDict()
    assert row["v_1_12"] == "p" and row["v_1_3"] == "s"


def test_left_wins_and_pair_by_id(spark):
    left = spark.createDataFrame([(1, "a")], "id long, x string")
    right = spark.createDataFrame([(1, "b", 5)], "id long, x string, y int")
    row = join_left_wins(left, right, "id").collect()[0]
    assert row["x"] == "a" and row["y"] == 5
    assert pair_by_id(left, right.select("id", "y")).count() == 1


def test_read_export_csv_null_tokens_and_mismatches(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "slotbooking.csv"), "w") as fh:
        fh.write("id,palletamount,handling\n41700000000000001,NA,E02_OUTBOUND\n41700000000000002,ten,N/A\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("palletamount", T.LongType()),
                           T.StructField("handling", T.StringType())])
    rows = {r["id"]: r for r in read_export_csv(spark, folder, schema).collect()}
    assert rows[41700000000000001]["palletamount"] is None and rows[41700000000000001][CORRUPT] is None
    assert rows[41700000000000002]["handling"] is None and rows[41700000000000002][CORRUPT] == "type_mismatch"
