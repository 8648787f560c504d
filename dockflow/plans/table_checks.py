"""Data-quality checks over the export tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import narrow_row_tasks, new_run_dir
from dockflow.sources.tables import TABLE_NAMES, read_table

# Link columns that point at an entity table: (link table, column, entity table).
LINK_REFERENCES = [
    ("slotbooking_carrier", "slotbooking_id", "slotbooking"),
    ("slotbooking_carrier", "carrier_id", "carrier"),
    ("slotbooking_order", "slotbooking_id", "slotbooking"),
    ("slotbooking_order", "order_id", "transport_order"),
    ("bookingwindow_carrier", "carrier_id", "carrier"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table, repeated and null-filled rows included."""
    return _union([read_table(spark, data_dir, t).agg(F.count("*").alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in TABLE_NAMES])


def repeated_rows_of(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct rows (NULL equals NULL, NaN equals NaN, arrays element-wise),
    repeated rows and rows whose non-null first-column value repeats.

    One chain of aggregates: distinct rows with their multiplicity, then per
    first-column value, then the totals.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
    per_key = per_row.groupBy(first).agg(F.sum("__n").alias("__rows"),
                                         F.count("*").alias("__distinct"))
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNotNull() & (F.col("__rows") > 1), F.col("__rows"))),
                   F.lit(0)).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_keys")


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and repeated first-column values per input table."""
    return _union([repeated_rows_of(read_table(spark, data_dir, t), t) for t in TABLE_NAMES])


def repeated_links(link: DataFrame, link_table: str) -> DataFrame:
    """Each link that stands in several rows, once, with how many rows there are too many."""
    return (link.groupBy(*link.columns).agg(F.count("*").alias("__n")).where("__n > 1").select(
        F.lit(link_table).alias("link_table"), F.lit(None).cast("string").alias("column_name"),
        F.to_json(F.struct(*[F.col(c) for c in link.columns])).alias("link_row"),
        F.lit("repeated_row").alias("problem"), (F.col("__n") - 1).alias("n_rows")))


def link_checks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(report, offending rows) for every link column that points at an entity."""
    reports, offenders = [], []
    repeated = _union([
        repeated_rows_of(read_table(spark, data_dir, t), t).select(
            F.col("table_name").alias("link_table"), "repeated_rows")
        for t in dict.fromkeys(t for t, _, _ in LINK_REFERENCES)])
    for link_table, column, entity in LINK_REFERENCES:
        link = read_table(spark, data_dir, link_table)
        ids = (read_table(spark, data_dir, entity).select(F.col("id").alias("__id")).distinct()
               .withColumn("__hit", F.lit(True)))
        flagged = (link.join(ids, F.col(column) == F.col("__id"), "left")
                   .withColumn("problem", F.when(F.col(column).isNull(), F.lit("null_key"))
                               .when(F.col("__hit").isNull(), F.lit("unmatched_key"))))
        reports.append(flagged.agg(
            F.count("*").alias("rows"),
            F.count(F.when(F.col("problem") == "null_key", 1)).alias("null_keys"),
            F.count(F.when(F.col("problem") == "unmatched_key", 1)).alias("unmatched_keys"))
            .select(F.lit(link_table).alias("link_table"), F.lit(column).alias("column_name"),
                    "rows", "null_keys", "unmatched_keys"))
        offenders.append(flagged.where(F.col("problem").isNotNull()).select(
            F.lit(link_table).alias("link_table"), F.lit(column).alias("column_name"),
            F.to_json(F.struct(*[F.col(c) for c in link.columns])).alias("link_row"), "problem",
            F.lit(1).cast("bigint").alias("n_rows")))
    offenders += [repeated_links(read_table(spark, data_dir, t), t)
                  for t in dict.fromkeys(t for t, _, _ in LINK_REFERENCES)]
    report = _union(reports).join(repeated, "link_table").select(
        "link_table", "column_name", "rows", "null_keys", "unmatched_keys", "repeated_rows")
    return report, _union(offenders)


def link_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, unmatched and repeated link keys per link column; offending link
    rows are written to a quarantine table beside the report."""
    report, offenders = link_checks(spark, data_dir)
    out_dir = new_run_dir(spark, "link_integrity_report")
    tables = {name for link_table, _, entity in LINK_REFERENCES for name in (link_table, entity)}
    with narrow_row_tasks(spark, max(read_table(spark, data_dir, name).count() for name in tables)):
        offenders.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


# --- DuckDB statements of the same results -------------------------------------------------

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_NAMES)

_FIRST_COLUMN = {"slotbooking": "id", "carrier": "id", "transport_order": "id",
                 "slotbooking_carrier": "slotbooking_id", "slotbooking_order": "slotbooking_id",
                 "bookingwindow": "daywindow_id", "bookingwindow_carrier": "bookingwindow_id",
                 "truck_request": "plan_id", "csv_export": "directory"}

REPEATED_ROW_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {t}
         WHERE {_FIRST_COLUMN[t]} IS NOT NULL GROUP BY {_FIRST_COLUMN[t]} HAVING count(*) > 1))
         AS repeated_keys""" for t in TABLE_NAMES)

LINK_INTEGRITY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{lt}' AS link_table, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE l.{c} IS NULL) AS null_keys,
       count(*) FILTER (WHERE l.{c} IS NOT NULL AND l.{c} NOT IN (SELECT id FROM {e})) AS unmatched_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {lt})) AS repeated_rows
FROM {lt} l""" for lt, c, e in LINK_REFERENCES)
