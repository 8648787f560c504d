"""CSV export lines to files, fields and cells.

The export table holds raw lines (directory, file_name, line_no, line). A CSV
file is a (directory, file_name) whose name ends in ``.csv`` (case-sensitive).
Line 1 is the header. Fields are split on commas outside double quotes; a
quoted field loses its enclosing quotes and a doubled quote inside it is one
quote. A trailing carriage return is removed first.

A file is unreadable ('malformed') if any line has an unclosed quote or more
fields than the header; blank data lines are skipped and short rows are
padded with NULLs.

A line is first split on its double quotes: the pieces at even places, from 0, lie
outside quotes, and only their commas separate fields. An even number of pieces
means an unclosed quote. This takes one pass however long a field is. Per-file
facts (header, readability, row count) are one aggregate over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.parsing import null_if_token

# Stands for a comma between fields; CSV text holds no NUL characters.
SEPARATOR = "\0"
MALFORMED = "malformed"
FILE_KEYS = ["directory", "file_name"]


def unquote_field(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(pieces: Column) -> Column:
    """The raw fields of a line from its pieces between double quotes."""
    outside = F.transform(pieces, lambda p, i: F.when(
        i % 2 == 0, F.replace(p, F.lit(","), F.lit(SEPARATOR))).otherwise(p))
    return F.split(F.array_join(outside, '"'), SEPARATOR, -1)


def csv_lines(export: DataFrame) -> DataFrame:
    """Lines of CSV files with text, blank flag, well-formed flag and raw fields."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return (export.where(F.col("file_name").endswith(".csv"))
            .withColumn("text", text)
            .withColumn("blank", F.col("text") == "")
            .withColumn("__pieces", F.split("text", '"', -1))
            .withColumn("well_formed", F.size("__pieces") % 2 == 1)
            .withColumn("raw_fields", split_fields(F.col("__pieces")))
            .withColumn("n_fields", F.size("raw_fields")).drop("__pieces"))


def csv_files(lines: DataFrame) -> DataFrame:
    """One row per CSV file: header names, n_columns, n_rows, readable, error."""
    is_data = (F.col("line_no") > 1) & ~F.col("blank")
    per_file = lines.groupBy(*FILE_KEYS).agg(
        F.max(F.when(F.col("line_no") == 1, F.col("raw_fields"))).alias("__header"),
        F.max((~F.col("well_formed")).cast("int")).alias("__bad_quotes"),
        F.max(F.when(is_data, F.col("n_fields"))).alias("__widest"),
        F.count(F.when(is_data, 1)).alias("__rows"))
    n_columns = F.size("__header")
    readable = ((F.col("__bad_quotes") == 0) & F.col("__header").isNotNull()
                & (F.coalesce(F.col("__widest"), F.lit(0)) <= n_columns))
    return per_file.select(
        *FILE_KEYS,
        F.when(readable, F.transform("__header", unquote_field)).alias("columns"),
        F.when(readable, n_columns).cast("int").alias("n_columns"),
        F.when(readable, F.col("__rows")).cast("bigint").alias("n_rows"),
        readable.alias("readable"),
        F.when(~readable, F.lit(MALFORMED)).alias("error"))


def csv_cells(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (data line, header position) of every readable file.

    value is the unquoted field, NULL for a null token or a missing trailing
    field. The file table has one row per file, so the join is broadcast
    when small and otherwise a shuffle on the file key that AQE can split.
    """
    readable = files.where("readable").select(*FILE_KEYS, "columns", "n_columns")
    data = lines.where((F.col("line_no") > 1) & ~F.col("blank")).select(
        *FILE_KEYS, "line_no", "raw_fields")
    joined = data.join(readable, FILE_KEYS, "inner")
    cells = joined.select(*FILE_KEYS, "line_no", "raw_fields",
                          F.posexplode("columns").alias("__pos", "column_name"))
    raw = F.when(F.col("__pos") < F.size("raw_fields"),
                 F.try_element_at("raw_fields", (F.col("__pos") + 1).cast("int")))
    return cells.select(*FILE_KEYS, "line_no", (F.col("__pos") + 1).cast("int").alias("position"),
                        "column_name", null_if_token(unquote_field(raw)).alias("value"))


def file_columns(files: DataFrame) -> DataFrame:
    """(directory, file_name, position, column_name, n_rows) of readable files."""
    return files.where("readable").select(
        *FILE_KEYS, "n_rows", F.posexplode("columns").alias("__pos", "column_name")).select(
        *FILE_KEYS, (F.col("__pos") + 1).cast("int").alias("position"), "column_name", "n_rows")
