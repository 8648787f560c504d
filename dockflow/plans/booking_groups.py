"""Bookings that belong together because they share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.components import component_roots
from dockflow.operators.materialize import materialize
from dockflow.sources.tables import read_tables


def booking_groups(slotbooking: DataFrame, transport_order: DataFrame, slotbooking_order: DataFrame) -> DataFrame:
    """id, group_id, group_bookings and group_orders of every distinct booking id.

    Each order ties its bookings to the smallest one of them, which links the same
    bookings as all pairs would, with one row per booking and order. An order then
    counts once, in the group of its smallest booking.
    """
    bookings = materialize(slotbooking.select("id").distinct(), "booking_ids")
    links = materialize(
        slotbooking_order.join(bookings, F.col("slotbooking_id") == F.col("id"), "left_semi")
        .join(transport_order.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .select("order_id", "slotbooking_id").distinct(), "booking_order_links")
    orders = links.groupBy("order_id").agg(F.min("slotbooking_id").alias("first"))
    roots = component_roots(links.join(orders, "order_id").select(F.col("slotbooking_id").alias("a"),
                                                                  F.col("first").alias("b")))
    members = materialize(
        bookings.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("group_id")),
        "booking_groups")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_bookings"))
    order_counts = (orders.groupBy("first").agg(F.count("*").alias("n"))
                    .join(members, F.col("first") == F.col("id")).groupBy("group_id").agg(F.sum("n").alias("group_orders")))
    return members.join(sizes.join(order_counts, "group_id", "left"), "group_id").select(
        "id", "group_id", "group_bookings", F.coalesce("group_orders", F.lit(0)).alias("group_orders"))


def linked_booking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's group: all bookings it shares orders with, directly or through others.

    These are to be rescheduled together, and to be kept on one side of a training split.
    """
    return booking_groups(**read_tables(spark, data_dir, "slotbooking", "transport_order", "slotbooking_order"))
