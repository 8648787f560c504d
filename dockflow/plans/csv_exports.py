"""Jobs over raw CSV export directories: cells, previews, type inference,
profiles and a typed booking ingest with quarantine."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import parsing as PX
from dockflow.operators import csv_lines as CL
from dockflow.operators import profiling as PF
from dockflow.operators.column_links import column_links
from dockflow.operators.materialize import materialize
from dockflow.session import checkpoint_root, new_run_dir
from dockflow.sources.tables import read_table

BOOKING_FILE = "slotbooking.csv"
CARRIER_FILE = "carrier.csv"
CARRIER_HEADER = ["id", "code", "name", "active"]
BOOKING_HEADER = ["id", "startdate", "palletamount", "handling", "duration"]


def _lines_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed lines (lazy) and the per-file table (written once: it is small and
    every downstream step joins it)."""
    lines = CL.csv_lines(read_table(spark, data_dir, "csv_export"))
    return lines, materialize(CL.csv_files(lines), "csv_files")


def _cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines, files = _lines_files(spark, data_dir)
    return files, CL.csv_cells(lines, files)


def csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable CSV export in long form: one row per data line and column."""
    return _cells(spark, data_dir)[1]


def export_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the CSV files of each export connect: which columns hold the ids of another file, and how completely."""
    return column_links(csv_cells(spark, data_dir))


def file_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` data lines of every CSV file, raw.

    ``row_number() <= n`` lets Spark keep at most n rows per file on every
    map task before the shuffle, so a huge file costs n rows per task.
    """
    lines = read_table(spark, data_dir, "csv_export").where(
        F.col("file_name").endswith(".csv") & (F.col("line_no") >= 2))
    rank = F.row_number().over(Window.partitionBy(*CL.FILE_KEYS).orderBy("line_no"))
    return (lines.withColumn("__rank", rank).where(F.col("__rank") <= n)
            .select(*CL.FILE_KEYS, "line_no", "line"))


def column_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every CSV column with their occurrences."""
    dv = PF.distinct_values(_cells(spark, data_dir)[1])
    return (dv.groupBy(*CL.FILE_KEYS, "column_name", "value")
            .agg(F.sum("occurrences").cast("bigint").alias("occurrences")))


def column_type_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV column: the counts and parse tests behind type inference."""
    files, cells = _cells(spark, data_dir)
    return PF.column_evidence(files, cells).drop("column_name")


def cell_parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null cell parsed as timestamp, number and boolean (NULL on failure)."""
    cells = _cells(spark, data_dir)[1].where(F.col("value").isNotNull())
    v = F.col("value")
    return cells.select(*CL.FILE_KEYS, "line_no", "position",
                        PX.parse_timestamp(v).alias("as_timestamp"),
                        PX.parse_number(v).alias("as_number"),
                        PX.parse_boolean(v).alias("as_boolean"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every column of every readable CSV file."""
    files, cells = _cells(spark, data_dir)
    return PF.infer_types(PF.column_evidence(files, cells))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counts per CSV column and the category decision."""
    files, cells = _cells(spark, data_dir)
    return PF.approx_cardinality(files, cells)


def profile_exports(export: DataFrame) -> DataFrame:
    lines = CL.csv_lines(export)
    files = materialize(CL.csv_files(lines), "csv_files")
    types = PF.infer_types(PF.column_evidence(files, CL.csv_cells(lines, files)))
    return PF.file_profile(files, types)


def write_profile_reports(profile: DataFrame, report_root: str) -> str:
    """Write one report per file into a new run folder under ``report_root``.

    Runs never delete: a file's current report is the one from the latest run
    (see :func:`latest_profile_reports`), so a rerun replaces it.
    """
    run = f"{report_root}/run_ts={time.time_ns()}-{uuid.uuid4().hex[:8]}"
    profile.write.mode("errorifexists").partitionBy("directory", "file_name").json(run)
    return run


def latest_profile_reports(spark: SparkSession, report_root: str) -> DataFrame:
    """The newest report of every file ever profiled under ``report_root``."""
    reports = spark.read.json(report_root)
    newest = Window.partitionBy(*CL.FILE_KEYS).orderBy(F.col("run_ts").desc())
    return reports.withColumn("__r", F.row_number().over(newest)).where("__r = 1").drop("__r")


def export_directory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every CSV file of every export directory and write one report per file.

    An unreadable file is reported with error 'malformed'; it never stops the run.
    """
    profile_path = new_run_dir(spark, "export_directory_profile")
    profile_exports(read_table(spark, data_dir, "csv_export")).write.parquet(profile_path)
    profile = spark.read.parquet(profile_path)
    write_profile_reports(profile, f"{checkpoint_root(spark)}/dockflow/profile_reports")
    return profile.select(*CL.FILE_KEYS, "n_rows", "n_columns", "columns", "types", "error")


def booking_lines(export: DataFrame) -> DataFrame:
    """Typed rows and rejection reasons for the data lines of booking exports."""
    lines = CL.csv_lines(export.where(F.col("file_name") == BOOKING_FILE))
    headers = (lines.where(F.col("line_no") == 1)
               .select(*CL.FILE_KEYS, F.transform("raw_fields", CL.unquote_field).alias("__header")))
    data = (lines.where((F.col("line_no") > 1) & ~F.col("blank"))
            .join(headers, CL.FILE_KEYS, "inner")
            .where(F.col("__header") == F.array(*[F.lit(h) for h in BOOKING_HEADER])))

    def field(i: int):
        return PX.null_if_token(CL.unquote_field(F.try_element_at("raw_fields", F.lit(i))))

    typed = data.select(
        "directory", "file_name", "line_no", "line", "well_formed", "n_fields",
        field(1).alias("__id"), field(2).alias("__start"), field(3).alias("__pallets"),
        field(4).alias("handling"), field(5).alias("__duration"))
    typed = typed.select(
        "*",
        PX.parse_integer(F.col("__id")).alias("id"),
        PX.parse_timestamp(F.col("__start")).alias("startdate"),
        PX.parse_integer(F.col("__pallets")).alias("palletamount"),
        PX.parse_number(F.col("__duration")).alias("duration"))
    reason = (F.when(~F.col("well_formed"), F.lit("unclosed_quote"))
               .when(F.col("n_fields") != len(BOOKING_HEADER), F.lit("field_count"))
               .when(F.col("id").isNull(), F.lit("bad_id"))
               .when(F.col("__start").isNotNull() & F.col("startdate").isNull(), F.lit("bad_startdate"))
               .when(F.col("__pallets").isNotNull() & F.col("palletamount").isNull(),
                     F.lit("bad_palletamount"))
               .when(F.col("__duration").isNotNull() & F.col("duration").isNull(),
                     F.lit("bad_duration")))
    return typed.withColumn("reason", reason)


def run_booking_ingest(export: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the typed booking table and the quarantine of rejected lines."""
    spark = export.sparkSession
    paths = {"checked": f"{out_dir}/checked_lines", "bookings": f"{out_dir}/bookings",
             "quarantine": f"{out_dir}/quarantine"}
    booking_lines(export).write.mode("errorifexists").parquet(paths["checked"])
    checked = spark.read.parquet(paths["checked"])
    (checked.where(F.col("reason").isNull())
     .select("directory", "line_no", "id", "startdate", "palletamount", "handling", "duration")
     .write.mode("errorifexists").parquet(paths["bookings"]))
    (checked.where(F.col("reason").isNotNull())
     .select("directory", "file_name", "line_no", "line", "reason")
     .write.mode("errorifexists").parquet(paths["quarantine"]))
    return paths


def csv_booking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported slotbooking.csv as a typed booking table; misfits are quarantined."""
    paths = run_booking_ingest(read_table(spark, data_dir, "csv_export"),
                               new_run_dir(spark, "csv_booking_ingest"))
    return spark.read.parquet(paths["bookings"])


def carrier_master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier id: whether the master has it, how many exports list it, and how many codes and names it has.

    Master and exports are put below each other and grouped, so carriers missing on
    either side need no join.
    """
    export = read_table(spark, data_dir, "csv_export").where(F.col("file_name") == CARRIER_FILE)
    lines = CL.csv_lines(export)
    readable = CL.csv_files(lines).where(
        F.col("readable") & (F.col("columns") == F.array(*map(F.lit, CARRIER_HEADER)))).select(*CL.FILE_KEYS)

    def field(i: int):
        return PX.null_if_token(CL.unquote_field(F.try_element_at("raw_fields", F.lit(i))))

    listed = lines.where((F.col("line_no") > 1) & ~F.col("blank")).join(readable, CL.FILE_KEYS, "left_semi").select(
        PX.parse_integer(field(1)).alias("carrier_id"), "directory", field(2).alias("code"), field(3).alias("name"))
    master = read_table(spark, data_dir, "carrier").select(
        F.col("id").alias("carrier_id"), F.lit(None).cast("string").alias("directory"), "code", "name")
    return (listed.where("carrier_id IS NOT NULL").unionByName(master).groupBy("carrier_id")
            .agg(F.bool_or(F.col("directory").isNull()).alias("in_master"),
                 F.count_distinct("directory").alias("exports"), F.count_distinct("code").alias("code_variants"),
                 F.count_distinct("name").alias("name_variants")))


# --- DuckDB statements of the same results -------------------------------------------------

_LINES_SQL = f"""
SELECT *, text = '' AS blank,
       len(string_split(text, '"')) % 2 = 1 AS well_formed,
       string_split(array_to_string(list_transform(string_split(text, '"'), lambda p, i:
         CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(1)) ELSE p END), '"'), chr(1)) AS raw_fields
FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM csv_export
      WHERE suffix(file_name, '.csv'))
"""

_UNQUOTE_SQL = """(CASE WHEN length({f}) >= 2 AND starts_with({f}, '"') AND suffix({f}, '"')
  THEN replace({f}[2:length({f}) - 1], '""', '"') ELSE {f} END)"""

_FILES_SQL = f"""
SELECT directory, file_name,
       max(CASE WHEN line_no = 1 THEN raw_fields END) AS header,
       bool_or(NOT well_formed) AS bad_quotes,
       max(CASE WHEN line_no > 1 AND NOT blank THEN len(raw_fields) END) AS widest,
       count(*) FILTER (WHERE line_no > 1 AND NOT blank) AS n_rows
FROM ({_LINES_SQL}) GROUP BY directory, file_name
"""

_READABLE_SQL = f"""
SELECT directory, file_name, n_rows,
       list_transform(header, lambda f: {_UNQUOTE_SQL.format(f='f')}) AS columns
FROM ({_FILES_SQL})
WHERE NOT bad_quotes AND header IS NOT NULL AND coalesce(widest, 0) <= len(header)
"""

_NULL_TOKENS_SQL = ", ".join(f"'{t}'" for t in PX.NULL_TOKENS)

CSV_CELLS_SQL = f"""
WITH rf AS ({_READABLE_SQL}), l AS ({_LINES_SQL}),
c AS (SELECT rf.directory, rf.file_name, generate_subscripts(rf.columns, 1) AS position,
             unnest(rf.columns) AS column_name FROM rf),
x AS (SELECT l.directory, l.file_name, l.line_no, CAST(c.position AS INTEGER) AS position,
             c.column_name, l.raw_fields[c.position] AS raw
      FROM l JOIN c ON l.directory = c.directory AND l.file_name = c.file_name
      WHERE l.line_no > 1 AND NOT l.blank)
SELECT directory, file_name, line_no, position, column_name,
       CASE WHEN {_UNQUOTE_SQL.format(f='raw')} IN ({_NULL_TOKENS_SQL}) THEN NULL
            ELSE {_UNQUOTE_SQL.format(f='raw')} END AS value
FROM x
"""

EXPORT_LINK_DISCOVERY_SQL = f"""
WITH c AS MATERIALIZED ({CSV_CELLS_SQL}),
k AS (SELECT directory, file_name, position FROM c GROUP BY ALL
      HAVING count(value) = count(*) AND count(DISTINCT value) = count(*)),
kv AS (SELECT c.* FROM c JOIN k USING (directory, file_name, position)),
p AS (SELECT DISTINCT c.directory, c.file_name, c.position, kv.file_name AS kf, kv.position AS kp, kv.column_name AS kn
      FROM c JOIN kv ON c.directory = kv.directory AND c.value = kv.value AND c.file_name <> kv.file_name)
SELECT c.directory, c.file_name, c.position, c.column_name, p.kf AS key_file_name, p.kp AS key_position,
       p.kn AS key_column_name, count(DISTINCT c.value) AS n_values, count(DISTINCT kv.value) AS n_matched,
       count(c.value) - count(kv.value) AS unmatched_cells
FROM p JOIN c USING (directory, file_name, position)
LEFT JOIN kv ON kv.directory = p.directory AND kv.file_name = p.kf AND kv.position = p.kp AND kv.value = c.value
GROUP BY ALL
"""

FILE_PREVIEW_SQL = """
SELECT directory, file_name, line_no, line FROM csv_export
WHERE suffix(file_name, '.csv') AND line_no >= 2
QUALIFY row_number() OVER (PARTITION BY directory, file_name ORDER BY line_no) <= 5
"""

COLUMN_DISTINCT_VALUES_SQL = f"""
SELECT directory, file_name, column_name, value, count(*) AS occurrences
FROM ({CSV_CELLS_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""

_TS_SQL = """try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
   CAST(regexp_extract({v}, '{p}', 1) AS INTEGER), CAST(regexp_extract({v}, '{p}', 2) AS INTEGER),
   CAST(regexp_extract({v}, '{p}', 3) AS INTEGER), CAST(regexp_extract({v}, '{p}', 4) AS INTEGER),
   CAST(regexp_extract({v}, '{p}', 5) AS INTEGER), CAST(regexp_extract({v}, '{p}', 6) AS INTEGER)),
   '%Y-%m-%d %H:%M:%S')"""


def _ts_sql(v: str) -> str:
    return (f"(CASE WHEN regexp_full_match({v}, '{PX.TIMESTAMP_PATTERN}') THEN "
            + _TS_SQL.format(v=v, p=PX.TIMESTAMP_PATTERN) + " END)")


_NUM_SQL = f"regexp_full_match({{v}}, '{PX.NUMBER_PATTERN}')"
_BOOL_TOKENS_SQL = ", ".join(f"'{t}'" for t in PX.BOOLEAN_TOKENS)

COLUMN_TYPE_EVIDENCE_SQL = f"""
WITH cells AS ({CSV_CELLS_SQL}), rf AS ({_READABLE_SQL}),
cols AS (SELECT directory, file_name, CAST(generate_subscripts(columns, 1) AS INTEGER) AS position,
                n_rows FROM rf),
ev AS (SELECT directory, file_name, position,
              count(value) AS non_null, count(DISTINCT value) AS n_distinct,
              bool_and({_ts_sql('value')} IS NOT NULL) FILTER (WHERE value IS NOT NULL) AS ts,
              bool_and({_NUM_SQL.format(v='value')}) FILTER (WHERE value IS NOT NULL) AS num,
              bool_and(value IN ({_BOOL_TOKENS_SQL})) FILTER (WHERE value IS NOT NULL) AS bl
       FROM cells GROUP BY ALL)
SELECT cols.directory, cols.file_name, cols.position, cols.n_rows,
       cols.n_rows - coalesce(ev.non_null, 0) AS n_null,
       coalesce(ev.n_distinct, 0) AS n_distinct,
       coalesce(ev.ts, true) AS all_timestamp,
       (cols.n_rows - coalesce(ev.non_null, 0)) = 0 AND coalesce(ev.num, true) AS all_numeric,
       coalesce(ev.bl, true) AS boolean_domain,
       CASE WHEN cols.n_rows > 0 THEN coalesce(ev.n_distinct, 0) / cols.n_rows END AS distinct_ratio
FROM cols LEFT JOIN ev USING (directory, file_name, position)
"""

CSV_TYPE_INFERENCE_SQL = f"""
WITH e AS ({COLUMN_TYPE_EVIDENCE_SQL}), rf AS ({_READABLE_SQL}),
names AS (SELECT directory, file_name, CAST(generate_subscripts(columns, 1) AS INTEGER) AS position,
                 unnest(columns) AS column_name FROM rf)
SELECT e.directory, e.file_name, e.position, names.column_name,
       CASE WHEN all_timestamp THEN 'timestamp' WHEN all_numeric THEN 'numeric'
            WHEN boolean_domain THEN 'boolean' WHEN distinct_ratio < 0.05 THEN 'category'
            ELSE 'string' END AS inferred_type
FROM e JOIN names USING (directory, file_name, position)
"""

CELL_PARSE_VALUES_SQL = f"""
SELECT directory, file_name, line_no, position,
       {_ts_sql('value')} AS as_timestamp,
       CASE WHEN {_NUM_SQL.format(v='value')} THEN CAST(trim(value) AS DOUBLE) END AS as_number,
       CASE WHEN value IN ('True', 'true', '1') THEN true
            WHEN value IN ('False', 'false', '0') THEN false END AS as_boolean
FROM ({CSV_CELLS_SQL}) WHERE value IS NOT NULL
"""

EXPORT_DIRECTORY_PROFILE_SQL = f"""
WITH f AS ({_FILES_SQL}), t AS ({CSV_TYPE_INFERENCE_SQL}),
tt AS (SELECT directory, file_name, list(inferred_type ORDER BY position) AS types FROM t GROUP BY ALL),
ok AS (SELECT *, NOT bad_quotes AND header IS NOT NULL AND coalesce(widest, 0) <= len(header) AS readable
       FROM f)
SELECT ok.directory, ok.file_name,
       CASE WHEN readable THEN n_rows END AS n_rows,
       CASE WHEN readable THEN CAST(len(header) AS INTEGER) END AS n_columns,
       CASE WHEN readable THEN list_transform(header, lambda f: {_UNQUOTE_SQL.format(f='f')}) END AS columns,
       CASE WHEN readable THEN tt.types END AS types,
       CASE WHEN readable THEN NULL ELSE 'malformed' END AS error
FROM ok LEFT JOIN tt USING (directory, file_name)
"""

CARRIER_MASTER_RECONCILIATION_SQL = f"""
WITH cells AS ({CSV_CELLS_SQL}),
f AS (SELECT directory FROM cells WHERE file_name = 'carrier.csv' GROUP BY directory
      HAVING list(DISTINCT column_name || position ORDER BY column_name || position) = ['active4', 'code2', 'id1', 'name3']),
l AS (SELECT directory, max(value) FILTER (WHERE position = 1) AS id, max(value) FILTER (WHERE position = 2) AS code,
             max(value) FILTER (WHERE position = 3) AS name
      FROM cells SEMI JOIN f USING (directory) WHERE file_name = 'carrier.csv' GROUP BY directory, line_no),
a AS (SELECT TRY_CAST(id AS BIGINT) AS carrier_id, directory, code, name FROM l
      WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
      UNION ALL SELECT id, NULL, code, name FROM carrier)
SELECT carrier_id, bool_or(directory IS NULL) AS in_master, count(DISTINCT directory) AS exports,
       count(DISTINCT code) AS code_variants, count(DISTINCT name) AS name_variants
FROM a GROUP BY carrier_id
"""
