"""The encoded feature table and the jobs around it.

One row per complete outbound booking with the 13 model features and the
label. The carrier code, carrier name and product category are label-encoded
with a dictionary fitted on the same rows, which is written beside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.calendar import date_parts, is_weekend_of
from dockflow.functions.hashing import is_test_row
from dockflow.operators.encoding import apply_dictionary, fit_dictionary
from dockflow.operators.materialize import materialize
from dockflow.operators.ordering import global_rank
from dockflow.plans.booking_joins import LABELLED_BOOKINGS_SQL
from dockflow.plans.common import labelled
from dockflow.session import new_run_dir

ENCODED_COLUMNS = ["code", "name", "productcategory"]
# The 13 model features, in vector order.
FEATURE_COLUMNS = ["palletamount", "duration", "code", "name", "productcategory",
                   "startdate_month", "startdate_day", "startdate_hour",
                   "loadingpta_month", "loadingpta_day", "loadingpta_hour",
                   "startdate_is_weekend", "loadingpta_is_weekend"]
TABLE_COLUMNS = ["id_1", "palletamount", "duration", "code", "name", "productcategory",
                 "punctuality", "startdate_month", "startdate_day", "startdate_hour",
                 "loadingpta_month", "loadingpta_day", "loadingpta_hour",
                 "startdate_is_weekend", "loadingpta_is_weekend"]
# Test shares of the held-out splits.
FOREST_TEST_SHARE = 0.3
NB_TEST_SHARE = 0.3
KNN_TEST_SHARE = 0.2
TREE_TEST_SHARE = 0.5


def calendar_columns(df: DataFrame) -> DataFrame:
    """Month, day, hour and weekend flag of startdate and loadingpta."""
    return df.select("*", *date_parts("startdate"), *date_parts("loadingpta"),
                     is_weekend_of("startdate"), is_weekend_of("loadingpta"))


def encode_features(labelled_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    rows = calendar_columns(labelled_rows)
    rows = apply_dictionary(rows, dictionary, ENCODED_COLUMNS)
    return rows.select(
        "id_1", "palletamount", F.col("duration_rounded").alias("duration"),
        "code", "name", "productcategory", F.col("punctuality_class").alias("punctuality"),
        "startdate_month", "startdate_day", "startdate_hour",
        "loadingpta_month", "loadingpta_day", "loadingpta_hour",
        "startdate_is_weekend", "loadingpta_is_weekend")


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the dictionary, then the feature table encoded with it, under ``out_dir``.

    The labelled rows are written once (``labelled_bookings``), so the joins
    run a single time; the dictionary is fitted on them, written and read
    back, so the table is encoded with exactly the written codes and the
    broadcast size check reads Parquet footers only.
    """
    rows_path = f"{out_dir}/labelled_bookings"
    dict_path, table_path = f"{out_dir}/encoding_dictionary", f"{out_dir}/booking_features"
    labelled(spark, data_dir).write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    fit_dictionary(rows, ENCODED_COLUMNS).write.mode("errorifexists").parquet(dict_path)
    dictionary = spark.read.parquet(dict_path)
    encode_features(rows, dictionary).write.mode("errorifexists").parquet(table_path)
    return table_path, dict_path


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written to a fresh folder under the checkpoint root and read back."""
    table_path, _ = write_feature_table(spark, data_dir, new_run_dir(spark, "booking_feature_table"))
    return spark.read.parquet(table_path)


def booking_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled, encoded feature row per complete outbound booking (written)."""
    return feature_table(spark, data_dir).select(*TABLE_COLUMNS)


def category_encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value-to-code dictionary of the feature table (written, then read back)."""
    _, dict_path = write_feature_table(spark, data_dir, new_run_dir(spark, "category_encoding_dictionary"))
    return spark.read.parquet(dict_path).select("column_name", "value", "code")


def booking_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day, hour and weekend flags of each complete outbound booking."""
    return calendar_columns(labelled(spark, data_dir)).select(
        "id_1", "startdate_month", "startdate_day", "startdate_hour",
        "loadingpta_month", "loadingpta_day", "loadingpta_hour",
        "startdate_is_weekend", "loadingpta_is_weekend")


def train_test_split(spark: SparkSession, data_dir: str, share: float = FOREST_TEST_SHARE,
                     seed: int = 42) -> DataFrame:
    """is_test per labelled booking from a seeded MD5 of its id."""
    return labelled(spark, data_dir).select("id_1", is_test_row("id_1", share, seed).alias("is_test"))


def apply_category_codes(spark: SparkSession, data_dir: str, share: float = FOREST_TEST_SHARE,
                         seed: int = 42) -> DataFrame:
    """Test bookings encoded with a dictionary fitted on training bookings only."""
    rows = materialize(labelled(spark, data_dir).withColumn("is_test", is_test_row("id_1", share, seed)),
                       "split_bookings")
    dictionary = fit_dictionary(rows.where(~F.col("is_test")), ENCODED_COLUMNS)
    test = rows.where(F.col("is_test")).select("id_1", *ENCODED_COLUMNS)
    return apply_dictionary(test, dictionary, ENCODED_COLUMNS).select(
        "id_1", *[F.col(c).cast("int").alias(c) for c in ENCODED_COLUMNS])


def feature_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_index 0..n-1 of the feature rows in booking id order."""
    ids = labelled(spark, data_dir).select("id_1")
    return global_rank(ids, [F.col("id_1").asc()], "row_index", start=0).select("row_index", "id_1")


def feature_vectors(table: DataFrame) -> DataFrame:
    """(id_1, features array<double>, label int) from a feature table."""
    return table.select("id_1", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
                        F.col("punctuality").cast("int").alias("label"))


def model_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 features of each labelled booking as one vector beside its label."""
    return feature_vectors(feature_table(spark, data_dir))


# --- DuckDB statements of the same results -------------------------------------------------

_DICT_SQL = """
SELECT '{c}' AS column_name, CAST(v AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT {c} AS v FROM {src} WHERE {c} IS NOT NULL)
"""


def _dictionary_sql(src: str) -> str:
    return " UNION ALL ".join(_DICT_SQL.format(c=c, src=src) for c in ENCODED_COLUMNS)


CATEGORY_ENCODING_DICTIONARY_SQL = (
    f"WITH lb AS ({LABELLED_BOOKINGS_SQL}) " + _dictionary_sql("lb"))

_CALENDAR_SQL = """
CAST(month(startdate) AS INTEGER) AS startdate_month, CAST(day(startdate) AS INTEGER) AS startdate_day,
CAST(hour(startdate) AS INTEGER) AS startdate_hour,
CAST(month(loadingpta) AS INTEGER) AS loadingpta_month, CAST(day(loadingpta) AS INTEGER) AS loadingpta_day,
CAST(hour(loadingpta) AS INTEGER) AS loadingpta_hour,
CAST(CASE WHEN isodow(startdate) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS startdate_is_weekend,
CAST(CASE WHEN isodow(loadingpta) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS loadingpta_is_weekend
"""

BOOKING_CALENDAR_FEATURES_SQL = f"SELECT id_1, {_CALENDAR_SQL} FROM ({LABELLED_BOOKINGS_SQL})"

BOOKING_FEATURE_TABLE_SQL = f"""
WITH lb AS ({LABELLED_BOOKINGS_SQL}), d AS ({_dictionary_sql("lb")})
SELECT lb.id_1, lb.palletamount, lb.duration_rounded AS duration,
       dc.code AS code, dn.code AS name, dp.code AS productcategory,
       lb.punctuality_class AS punctuality, {_CALENDAR_SQL.replace('startdate', 'lb.startdate').replace('loadingpta', 'lb.loadingpta').replace('AS lb.', 'AS ')}
FROM lb
JOIN d dc ON dc.column_name = 'code' AND dc.value = lb.code
JOIN d dn ON dn.column_name = 'name' AND dn.value = lb.name
JOIN d dp ON dp.column_name = 'productcategory' AND dp.value = lb.productcategory
"""

_SPLIT_SQL = "CAST(('0x' || substr(md5('{seed}:' || CAST(id_1 AS VARCHAR)), 1, 8)) AS BIGINT) < {share} * 4294967296"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id_1, {_SPLIT_SQL.format(seed=42, share=FOREST_TEST_SHARE)} AS is_test FROM ({LABELLED_BOOKINGS_SQL})
"""

APPLY_CATEGORY_CODES_SQL = f"""
WITH lb AS (SELECT *, {_SPLIT_SQL.format(seed=42, share=FOREST_TEST_SHARE)} AS is_test
            FROM ({LABELLED_BOOKINGS_SQL})),
tr AS (SELECT * FROM lb WHERE NOT is_test),
d AS ({_dictionary_sql("tr")})
SELECT t.id_1, dc.code AS code, dn.code AS name, dp.code AS productcategory
FROM lb t
LEFT JOIN d dc ON dc.column_name = 'code' AND dc.value = t.code
LEFT JOIN d dn ON dn.column_name = 'name' AND dn.value = t.name
LEFT JOIN d dp ON dp.column_name = 'productcategory' AND dp.value = t.productcategory
WHERE t.is_test
"""

FEATURE_ROW_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY id_1) - 1 AS row_index, id_1 FROM ({LABELLED_BOOKINGS_SQL})
"""

MODEL_FEATURE_VECTORS_SQL = f"""
SELECT id_1, [CAST(palletamount AS DOUBLE), CAST(duration AS DOUBLE), CAST(code AS DOUBLE),
              CAST(name AS DOUBLE), CAST(productcategory AS DOUBLE),
              CAST(startdate_month AS DOUBLE), CAST(startdate_day AS DOUBLE),
              CAST(startdate_hour AS DOUBLE), CAST(loadingpta_month AS DOUBLE),
              CAST(loadingpta_day AS DOUBLE), CAST(loadingpta_hour AS DOUBLE),
              CAST(startdate_is_weekend AS DOUBLE), CAST(loadingpta_is_weekend AS DOUBLE)] AS features,
       punctuality AS label
FROM ({BOOKING_FEATURE_TABLE_SQL})
"""
