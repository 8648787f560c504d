"""Appointments per day and hour, maintained as bookings arrive.

The stream keeps one key row per (day, hour, booking id, outbound flag):
streaming de-duplication holds the keys seen so far in the checkpointed state
store, and the file sink writes each new key exactly once. The counts are a
small aggregate over the key table, so a repeated row or a replayed file never
counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.punctuality import OUTBOUND
from dockflow.session import new_run_dir
from dockflow.sources.tables import read_stream
from dockflow.streaming.common import run_available


def booking_keys(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("startdate").isNotNull())
            .select(F.to_date("startdate").alias("day"), F.hour("startdate").alias("hour"), "id",
                    F.coalesce(F.col("handling") == F.lit(OUTBOUND), F.lit(False)).alias("is_out"))
            .dropDuplicates(["day", "hour", "id", "is_out"]))


def update(stream: DataFrame, job_dir: str, every: str | None = None):
    """Catch up (or, with ``every``, keep running) into ``job_dir``."""
    return run_available(booking_keys(stream).writeStream.format("parquet").outputMode("append"),
                         f"{job_dir}/checkpoint", f"{job_dir}/keys", every)


def current(spark: SparkSession, job_dir: str) -> DataFrame:
    keys = spark.read.parquet(f"{job_dir}/keys")
    per_booking = keys.groupBy("day", "hour", "id").agg(F.max("is_out").alias("is_out"))
    return per_booking.groupBy("day", "hour").agg(
        F.count("*").alias("bookings"), F.count(F.when(F.col("is_out"), 1)).alias("outbound"))


def dock_hour_load_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Appointments per day and hour from the booking export read as a stream.

    With the ``job_dir`` of an earlier run, only files that came since are read.
    """
    job_dir = job_dir or new_run_dir(spark, "dock_hour_load_stream")
    update(read_stream(spark, data_dir, "slotbooking"), job_dir)
    return current(spark, job_dir)
