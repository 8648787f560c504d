"""Shared inputs of the booking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import bookings as B
from dockflow.sources.tables import read_tables

BOOKING_TABLES = ("slotbooking", "carrier", "transport_order", "slotbooking_carrier",
                  "slotbooking_order")


def booking_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *BOOKING_TABLES)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete outbound bookings with the punctuality label, unencoded."""
    t = booking_tables(spark, data_dir)
    return B.labelled_bookings(t["slotbooking"], t["carrier"], t["transport_order"],
                               t["slotbooking_carrier"], t["slotbooking_order"])


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = booking_tables(spark, data_dir)
    return B.latest_row_per_booking(t["slotbooking"], t["carrier"], t["transport_order"],
                                    t["slotbooking_carrier"], t["slotbooking_order"])
