"""From the five booking exports to one labelled row per outbound booking.

The chain is: bookings joined to carriers through ``slotbooking_carrier``,
bookings joined to orders through ``slotbooking_order``, the two paired on the
booking id (every carrier row of a booking with every order row), one winning
row per booking (latest order change, NULL last, then smallest carrier id, then
smallest order id), and finally the completeness and outbound filters and the
punctuality label.

The pairing is materialised only when a caller asks for the candidate rows
themselves. The winner never needs it: the ordering keys split cleanly between
the two sides (change date and order id on the order side, carrier id on the
carrier side), so the winner of the c x o pairs is the best carrier row paired
with the best order row. Each side is reduced to one row per booking with a
hash aggregate (see :mod:`dockflow.operators.top1`), which keeps the standing
booking that holds a tenth of all order links from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import punctuality as P
from dockflow.operators.joins import link_join
from dockflow.operators.top1 import any_row_per_key, running_top1, top1_per_key

BOOKING_COLS = ["startdate", "palletamount", "handling", "duration"]
CARRIER_COLS = ["code", "name"]
ORDER_COLS = ["productcategory", "loadingpta", "punctuality", "changeddate"]
CANDIDATE_COLS = ["id_1", "carrier_id", "order_id", "startdate", "palletamount", "handling",
                  "duration", "code", "name", "productcategory", "loadingpta", "punctuality",
                  "changeddate"]
# Fields that must all be present for a booking to be labelled.
REQUIRED_COLS = ["startdate", "palletamount", "handling", "duration", "code", "name",
                 "productcategory", "loadingpta", "punctuality"]
COMPLETE_COLS = ["id_1", "startdate", "palletamount", "duration", "code", "name",
                 "productcategory", "loadingpta", "punctuality"]


def booking_carrier_join(slotbooking: DataFrame, carrier: DataFrame,
                         slotbooking_carrier: DataFrame) -> DataFrame:
    """Bookings joined to their carriers; the booking id is id_1, the carrier's id_2."""
    out = link_join(slotbooking_carrier, slotbooking, carrier, "slotbooking_id", "carrier_id")
    return out.select("slotbooking_id", "carrier_id", "id_1", "startdate", "palletamount",
                      "handling", "duration", "status", "remark", "id_2", "code", "name")


def booking_order_join(slotbooking: DataFrame, transport_order: DataFrame,
                       slotbooking_order: DataFrame) -> DataFrame:
    """Bookings joined to their orders; the booking id is id_1, the order's id_2.

    The link meets the orders first (a join on order id, which has no hot
    key), then the bookings; AQE splits the partition of the standing booking.
    """
    link = slotbooking_order.where(F.col("slotbooking_id").isNotNull()
                                   & F.col("order_id").isNotNull())
    orders = transport_order.select(F.col("id").alias("id_2"), *ORDER_COLS)
    bookings = slotbooking.select(F.col("id").alias("id_1"), "startdate", "handling", "duration")
    out = (link.join(orders, F.col("order_id") == F.col("id_2"), "inner")
               .join(bookings, F.col("slotbooking_id") == F.col("id_1"), "inner"))
    return out.select("slotbooking_id", "order_id", "id_1", "startdate", "handling", "duration",
                      "id_2", *ORDER_COLS)


def booking_candidate_rows(slotbooking: DataFrame, carrier: DataFrame, transport_order: DataFrame,
                           slotbooking_carrier: DataFrame, slotbooking_order: DataFrame) -> DataFrame:
    """Every carrier row of a booking paired with every order row of it (c x o rows)."""
    carrier_side = booking_carrier_join(slotbooking, carrier, slotbooking_carrier).select(
        "id_1", "carrier_id", *BOOKING_COLS, *CARRIER_COLS)
    order_side = (slotbooking_order.where(F.col("slotbooking_id").isNotNull()
                                          & F.col("order_id").isNotNull())
                  .join(transport_order.select(F.col("id").alias("order_id"), *ORDER_COLS),
                        "order_id", "inner")
                  .withColumnRenamed("slotbooking_id", "id_1"))
    # Each order row pairs once per matching booking row, as in the order join.
    booking_rows = slotbooking.select(F.col("id").alias("id_1"))
    order_side = order_side.join(booking_rows, "id_1", "inner")
    return carrier_side.join(order_side, "id_1", "inner").select(*CANDIDATE_COLS)


def _carrier_winners(slotbooking_carrier: DataFrame, carrier: DataFrame) -> DataFrame:
    """Per booking id: the matched carrier with the smallest id."""
    links = slotbooking_carrier.where(F.col("slotbooking_id").isNotNull()
                                      & F.col("carrier_id").isNotNull())
    matched = links.join(carrier.select(F.col("id").alias("carrier_id"), *CARRIER_COLS),
                         "carrier_id", "inner")
    return top1_per_key(matched, ["slotbooking_id"], [("carrier_id", "asc")], CARRIER_COLS)


def _order_winners(slotbooking_order: DataFrame, transport_order: DataFrame) -> DataFrame:
    """Per booking id: the matched order with the latest change, then smallest id."""
    links = slotbooking_order.where(F.col("slotbooking_id").isNotNull()
                                    & F.col("order_id").isNotNull())
    matched = links.join(transport_order.select(F.col("id").alias("order_id"), *ORDER_COLS),
                         "order_id", "inner")
    return top1_per_key(matched, ["slotbooking_id"],
                        [("changeddate", "desc"), ("order_id", "asc")], ORDER_COLS)


def latest_row_per_booking(slotbooking: DataFrame, carrier: DataFrame, transport_order: DataFrame,
                           slotbooking_carrier: DataFrame, slotbooking_order: DataFrame) -> DataFrame:
    """One candidate row per booking: latest changeddate (NULL last), then
    smallest carrier id, then smallest order id. No filters are applied."""
    bookings = any_row_per_key(slotbooking.select(F.col("id").alias("id_1"), *BOOKING_COLS),
                               ["id_1"], BOOKING_COLS)
    carriers = _carrier_winners(slotbooking_carrier, carrier).withColumnRenamed("slotbooking_id", "id_1")
    orders = _order_winners(slotbooking_order, transport_order).withColumnRenamed("slotbooking_id", "id_1")
    return bookings.join(carriers, "id_1", "inner").join(orders, "id_1", "inner").select(*CANDIDATE_COLS)


def complete_outbound(latest: DataFrame, outbound: str = P.OUTBOUND) -> DataFrame:
    """Keep bookings whose winning row is complete and exactly outbound.

    The filter runs on the winner only: a booking whose latest row fails is
    dropped even when an older row would pass.
    """
    complete = F.lit(True)
    for c in REQUIRED_COLS:
        complete = complete & F.col(c).isNotNull()
    return latest.where(complete & (F.col("handling") == F.lit(outbound))).select(*COMPLETE_COLS)


def with_label(complete: DataFrame) -> DataFrame:
    """Add rounded minutes, the unclamped hour bucket and the -1/0/1 class."""
    p = P.round_half_even("punctuality")
    d = P.round_half_even("duration")
    return (complete
            .withColumn("punctuality_rounded", p)
            .withColumn("duration_rounded", d)
            .withColumn("hour_bucket", P.hour_bucket(F.col("punctuality_rounded"),
                                                     F.col("duration_rounded")))
            .withColumn("punctuality_class", P.clamp_class(F.col("hour_bucket"))))


def labelled_bookings(slotbooking: DataFrame, carrier: DataFrame, transport_order: DataFrame,
                      slotbooking_carrier: DataFrame, slotbooking_order: DataFrame,
                      bucket_range: tuple[int, int] = P.HOUR_BUCKET_RANGE) -> DataFrame:
    """Complete outbound bookings with their label, unencoded.

    The hour-bucket range filter is part of the labelling step and runs on the
    clamped class, so with the default bounds it keeps every booking; the
    separate hour-bucket report applies the range to the unclamped bucket.
    """
    latest = latest_row_per_booking(slotbooking, carrier, transport_order,
                                    slotbooking_carrier, slotbooking_order)
    lo, hi = bucket_range
    labelled = with_label(complete_outbound(latest))
    return labelled.where(F.col("punctuality_class").between(lo, hi))


def label_history(slotbooking: DataFrame, carrier: DataFrame, transport_order: DataFrame,
                  slotbooking_carrier: DataFrame, slotbooking_order: DataFrame,
                  slotbooking_arrival: DataFrame, order_arrival: DataFrame) -> DataFrame:
    """id_1, export_no, previous_class and punctuality_class after each export that changed a booking's class.

    Bookings and orders count from the first export they came in, carriers and
    links always. A booking's winning order is carried on from export to export,
    so nothing is computed again for exports that bring the booking no order.
    """
    def first(arrival: DataFrame, key: str, name: str) -> DataFrame:
        return arrival.groupBy(key).agg(F.min("export_no").alias(name))

    orders = transport_order.select(F.col("id").alias("order_id"), *ORDER_COLS).join(
        first(order_arrival, "order_id", "order_export"), "order_id")
    linked = slotbooking_order.where(F.col("slotbooking_id").isNotNull()).join(orders, "order_id")
    # An order that came before its booking counts from the booking's export on.
    dated = linked.join(first(slotbooking_arrival, "slotbooking_id", "booking_export"), "slotbooking_id").withColumn(
        "export_no", F.greatest("order_export", "booking_export"))
    winners = running_top1(dated, "slotbooking_id", "export_no", [("changeddate", "desc"), ("order_id", "asc")],
                           ["order_id", *ORDER_COLS]).withColumnRenamed("slotbooking_id", "id_1")
    bookings = any_row_per_key(slotbooking.select(F.col("id").alias("id_1"), *BOOKING_COLS), ["id_1"], BOOKING_COLS)
    carriers = _carrier_winners(slotbooking_carrier, carrier).withColumnRenamed("slotbooking_id", "id_1")
    complete = F.col("handling") == F.lit(P.OUTBOUND)
    for c in REQUIRED_COLS:
        complete = complete & F.col(c).isNotNull()
    classes = with_label(bookings.join(carriers, "id_1").join(winners, "id_1")).select(
        "id_1", "export_no", F.when(complete, F.col("punctuality_class")).cast("int").alias("punctuality_class"))
    before = F.lag("punctuality_class").over(Window.partitionBy("id_1").orderBy("export_no"))
    return (classes.withColumn("previous_class", before)
            .where(~F.col("previous_class").eqNullSafe(F.col("punctuality_class")))
            .select("id_1", "export_no", "previous_class", "punctuality_class"))
