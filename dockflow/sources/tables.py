"""Declared schemas for the slot-planning export tables.

Every table is read with its schema declared, never inferred: booking, order
and carrier ids are 17-digit integers above 2**53, so they must stay ``bigint``
from the file to the result, and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    # One dock appointment per row.
    "slotbooking": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("startdate", T.TimestampNTZType()),
        T.StructField("palletamount", T.LongType()),
        T.StructField("handling", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]),
    # Haulier master data.
    "carrier": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    # Order lines loaded at a booking; punctuality is the label source.
    "transport_order": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("productcategory", T.StringType()),
        T.StructField("loadingpta", T.TimestampNTZType()),
        T.StructField("punctuality", T.DoubleType()),
        T.StructField("changeddate", T.TimestampNTZType()),
    ]),
    "slotbooking_carrier": T.StructType([
        T.StructField("slotbooking_id", T.LongType()),
        T.StructField("carrier_id", T.LongType()),
    ]),
    "slotbooking_order": T.StructType([
        T.StructField("slotbooking_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
    ]),
    "bookingwindow": T.StructType([
        T.StructField("daywindow_id", T.LongType()),
        T.StructField("bookingwindow_id", T.LongType()),
    ]),
    "bookingwindow_carrier": T.StructType([
        T.StructField("bookingwindow_id", T.LongType()),
        T.StructField("carrier_id", T.LongType()),
    ]),
    # Trucks to place in the 24 x 3 slot grid of a plan.
    "truck_request": T.StructType([
        T.StructField("plan_id", T.StringType()),
        T.StructField("truck_id", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("preferred_time", T.IntegerType()),
        T.StructField("probabilities", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]),
    # Raw lines of CSV export directories.
    "csv_export": T.StructType([
        T.StructField("directory", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

TABLE_NAMES = list(TABLE_SCHEMAS)

# What the exports are planned with and when they came.
TABLE_SCHEMAS |= {
    # Docks open per slot cell of a site.
    "site_dock": T.StructType([
        T.StructField("site", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("docks", T.IntegerType()),
    ]),
    # Weekday and opening hours of each day window, in minutes of the day.
    "daywindow": T.StructType([
        T.StructField("daywindow_id", T.LongType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("opens_minute", T.IntegerType()),
        T.StructField("closes_minute", T.IntegerType()),
    ]),
    # The weekly exports that a booking or an order came in.
    "slotbooking_arrival": T.StructType([
        T.StructField("slotbooking_id", T.LongType()),
        T.StructField("export_no", T.LongType()),
    ]),
    "order_arrival": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("export_no", T.LongType()),
    ]),
    # The truck requests again, each with the batch it arrived in.
    "truck_request_log": T.StructType([
        *TABLE_SCHEMAS["truck_request"].fields, T.StructField("batch_no", T.LongType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_stream(spark: SparkSession, source_dir: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one export table as a stream of parquet files arriving in ``source_dir``.

    By default the stream picks up ``<name>.parquet``, be it one file or a folder
    of part files; an arrival folder of part files is read with ``glob="*.parquet"``.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(source_dir)
    # A pattern, because a stream can't start from the plain path of a single file.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")
