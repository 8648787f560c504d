"""Which columns of CSV files hold the ids of another file.

Each column is first reduced to its distinct values with their number of cells.
These meet the values of key columns by directory and value. A key column holds a
value once at most, so a value makes no more rows than its directory has key columns,
however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.csv_lines import FILE_KEYS
from dockflow.operators.materialize import materialize

COLUMN_KEYS = [*FILE_KEYS, "position", "column_name"]


def column_links(cells: DataFrame) -> DataFrame:
    """Pairs of a column and another file's key column in the same directory that have a value in common.

    ``cells`` are those of :func:`dockflow.operators.csv_lines.csv_cells`. A key column
    has no null and no repeated value. ``n_matched`` of the referring column's
    ``n_values`` distinct values are in the key column; ``unmatched_cells`` hold others.
    """
    values = materialize(cells.groupBy(*COLUMN_KEYS, "value").agg(F.count("*").alias("cells")), "column_values")
    columns = values.groupBy(*COLUMN_KEYS).agg(
        F.count("value").alias("n_values"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("cells"))), F.lit(0)).alias("n_cells"),
        (F.max(F.when(F.col("value").isNull(), 2).otherwise(F.col("cells"))) == 1).alias("is_key"))
    columns = materialize(columns, "csv_columns")
    keys = values.join(columns.where("is_key"), COLUMN_KEYS, "left_semi").select(
        "directory", "value", *[F.col(c).alias(f"key_{c}") for c in COLUMN_KEYS[1:]])
    pair = [*COLUMN_KEYS, *[f"key_{c}" for c in COLUMN_KEYS[1:]]]
    matched = (values.join(keys, ["directory", "value"]).where("file_name <> key_file_name")
               .groupBy(*pair).agg(F.count("*").alias("n_matched"), F.sum("cells").alias("matched_cells")))
    return matched.join(columns, COLUMN_KEYS).select(
        *pair, "n_values", "n_matched", (F.col("n_cells") - F.col("matched_cells")).alias("unmatched_cells"))
