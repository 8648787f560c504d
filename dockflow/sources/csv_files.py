"""Typed reading of CSV export files straight from a folder.

The export tables are usually delivered as lines (see
:mod:`dockflow.operators.csv_lines`); when the files themselves sit in shared
storage, this reads them with a declared schema, no inference. Spark's reader
knows one null token, so the others (NA, NULL, nan, N/A) are turned into NULL
after reading, before any cast, and lines that do not fit the schema land in a
corrupt-record column instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.parsing import NULL_TOKENS

CORRUPT = "_corrupt_record"


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files at ``path`` typed by ``schema``, plus ``_corrupt_record``.

    Columns are read as text first so every null token can be recognised, then
    cast with ``try_cast``: a value that does not fit its type becomes NULL and
    its line is kept in the corrupt-record column.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("multiLine", False)
           .schema(text_schema).csv(path))
    cols = []
    bad = F.col(CORRUPT)
    for f in schema.fields:
        v = F.when(F.col(f.name).isin(*NULL_TOKENS), F.lit(None)).otherwise(F.col(f.name))
        typed = v if isinstance(f.dataType, T.StringType) else v.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            bad = F.when(bad.isNull() & v.isNotNull() & typed.isNull(), F.lit("type_mismatch")).otherwise(bad)
    return raw.select(*cols, bad.alias(CORRUPT))
