"""Column evidence and type inference over CSV cells.

Inference takes the first rule that fits a column's data rows: 'timestamp'
(every non-null value is a timestamp; an all-null column counts), 'numeric'
(no NULL and every value a number), 'boolean' (the distinct non-null values
are a subset of the boolean tokens), 'category' (distinct non-null values /
data rows below 0.05), else 'string'.

The evidence is gathered in one pass: cells are first reduced to their
distinct values per column with an occurrence count (a partial aggregate, so a
huge column costs one row per distinct value), the parse tests run once per
distinct value, and a second aggregate folds them per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.parsing import BOOLEAN_TOKENS, is_number, is_timestamp
from dockflow.operators.csv_lines import FILE_KEYS, file_columns

CATEGORY_RATIO = 0.05
COLUMN_KEYS = FILE_KEYS + ["position"]


def distinct_values(cells: DataFrame) -> DataFrame:
    """(directory, file_name, position, column_name, value, occurrences) of non-null cells."""
    return (cells.where(F.col("value").isNotNull())
            .groupBy(*COLUMN_KEYS, "column_name", "value")
            .agg(F.count("*").alias("occurrences")))


def column_evidence(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per column of each readable file: counts, parse tests and distinct ratio."""
    per_value = distinct_values(cells)
    folded = per_value.groupBy(*COLUMN_KEYS).agg(
        F.count("*").alias("n_distinct"),
        F.sum("occurrences").alias("__non_null"),
        F.bool_and(is_timestamp(F.col("value"))).alias("__ts"),
        F.bool_and(is_number(F.col("value"))).alias("__num"),
        F.bool_and(F.col("value").isin(*BOOLEAN_TOKENS)).alias("__bool"))
    cols = file_columns(files)
    ev = cols.join(folded, COLUMN_KEYS, "left")
    n_null = F.col("n_rows") - F.coalesce(F.col("__non_null"), F.lit(0))
    return ev.select(
        *COLUMN_KEYS, "column_name", F.col("n_rows").cast("bigint"),
        n_null.cast("bigint").alias("n_null"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.col("__ts"), F.lit(True)).alias("all_timestamp"),
        ((n_null == 0) & F.coalesce(F.col("__num"), F.lit(True))).alias("all_numeric"),
        F.coalesce(F.col("__bool"), F.lit(True)).alias("boolean_domain"),
        F.when(F.col("n_rows") > 0,
               F.coalesce(F.col("n_distinct"), F.lit(0)) / F.col("n_rows")).alias("distinct_ratio"))


def infer_types(evidence: DataFrame) -> DataFrame:
    """(directory, file_name, position, column_name, inferred_type)."""
    inferred = (F.when(F.col("all_timestamp"), F.lit("timestamp"))
                 .when(F.col("all_numeric"), F.lit("numeric"))
                 .when(F.col("boolean_domain"), F.lit("boolean"))
                 .when(F.col("distinct_ratio") < CATEGORY_RATIO, F.lit("category"))
                 .otherwise(F.lit("string")))
    return evidence.select(*COLUMN_KEYS, "column_name", inferred.alias("inferred_type"))


def approx_cardinality(files: DataFrame, cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++) and the
    category decision they imply; n_rows is exact."""
    est = cells.groupBy(*COLUMN_KEYS).agg(F.approx_count_distinct("value", rsd).alias("__approx"))
    ev = file_columns(files).join(est, COLUMN_KEYS, "left")
    approx = F.coalesce(F.col("__approx"), F.lit(0)).cast("bigint")
    return ev.select(*COLUMN_KEYS, F.col("n_rows").cast("bigint"), approx.alias("approx_distinct"),
                     F.when(F.col("n_rows") > 0, approx / F.col("n_rows") < CATEGORY_RATIO)
                      .alias("is_category"))


def file_profile(files: DataFrame, types: DataFrame) -> DataFrame:
    """One row per CSV file: rows, columns, names, inferred types, or the error."""
    per_file = types.groupBy(*FILE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("position", "inferred_type"))).alias("__t"))
    out = files.join(per_file, FILE_KEYS, "left")
    types_arr = F.when(F.col("readable"),
                       F.coalesce(F.transform("__t", lambda s: s["inferred_type"]),
                                  F.array().cast("array<string>")))
    return out.select(*FILE_KEYS, "n_rows", "n_columns", "columns", types_arr.alias("types"), "error")
