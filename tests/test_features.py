"""Feature table, encoding dictionary, calendar parts, split and row index."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.functions.calendar import weekend_flag
from dockflow.operators.encoding import apply_dictionary, fit_dictionary
from dockflow.operators.ordering import global_rank
from dockflow.plans import features as FT
from tests.conftest import assert_same

SQL_CHECKED = [
    (FT.booking_feature_table, FT.BOOKING_FEATURE_TABLE_SQL),
    (FT.category_encoding_dictionary, FT.CATEGORY_ENCODING_DICTIONARY_SQL),
    (FT.booking_calendar_features, FT.BOOKING_CALENDAR_FEATURES_SQL),
    (FT.train_test_split, FT.TRAIN_TEST_SPLIT_SQL),
    (FT.apply_category_codes, FT.APPLY_CATEGORY_CODES_SQL),
    (FT.feature_row_index, FT.FEATURE_ROW_INDEX_SQL),
    (FT.model_feature_vectors, FT.MODEL_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_weekend_flag_edge_cases(spark):
    rows = [(2022, 1, 1), (2022, 1, 3), (2021, 2, 30), (None, 1, 1), (0, 1, 1), (2024, 13, 1)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(weekend_flag(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [1, 0, 0, 0, 0, 0]


def test_encoding_orders_by_code_point_and_native_type(spark):
    df = spark.createDataFrame([("b", 10), ("a", 2), ("B", 10)], "s string, n long")
    d = {(r["column_name"], r["value"]): r["code"] for r in fit_dictionary(df, ["s", "n"]).collect()}
    assert (d[("s", "b")], d[("s", "a")], d[("s", "B")]) == (2, 1, 0)
    assert (d[("n", "10")], d[("n", "2")]) == (1, 0)


def test_unseen_values_get_no_code(spark):
    train = spark.createDataFrame([("x",), ("y",)], "c string")
    test = spark.createDataFrame([("y",), ("z",), (None,)], "c string")
    codes = [r["c"] for r in apply_dictionary(test, fit_dictionary(train, ["c"]), ["c"]).orderBy(
        F.col("c").asc_nulls_last()).collect()]
    assert codes == [1, None, None]


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = global_rank(df, [F.col("k").asc()], "pos", start=0, num_partitions=6).toPandas()
    assert sorted(ranked["pos"]) == list(range(5000))
    assert (ranked.sort_values("pos")["k"].diff().dropna() >= 0).all()


def test_split_depends_on_id_only(spark):
    from dockflow.functions.hashing import is_test_row
    df = spark.createDataFrame([(41700000000000007,)], "id_1 long")
    a = df.select(is_test_row("id_1", 0.3)).collect()[0][0]
    b = df.repartition(3).select(is_test_row("id_1", 0.3)).collect()[0][0]
    assert a == b


def test_feature_table_written_with_dictionary(spark, sf001):
    from dockflow.session import new_run_dir
    out = new_run_dir(spark, "test_feature_table")
    table, dictionary = FT.write_feature_table(spark, sf001, out)
    t = spark.read.parquet(table)
    d = spark.read.parquet(dictionary)
    assert t.columns == FT.TABLE_COLUMNS
    assert t.select("id_1").distinct().count() == t.count()
    assert dict(t.schema.fields and [(f.name, f.dataType.simpleString()) for f in t.schema.fields])["id_1"] == "bigint"
    n_codes = {r["column_name"]: r["n"] for r in d.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    for c in FT.ENCODED_COLUMNS:
        assert t.agg(F.max(c)).collect()[0][0] == n_codes[c] - 1
