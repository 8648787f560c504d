"""Punctuality labels maintained while orders and order links arrive as streams.

Orders and booking-order links arrive in one stream. Each micro-batch adds its rows
to the ``arrived`` table and joins its links with all orders so far and its orders
with all earlier links, so a link may arrive before or after its order. These are
joins of tables, which spill to disk where memory ends, however many orders there
are. The new (booking, order) pairs are reduced to the best order per booking --
latest change first, NULL last, then smallest order id -- and appended to the
``winners`` table. Because the winner is a maximum, merging is idempotent and
order-free: a late order with an older change date never displaces a newer one, and
a replayed batch changes nothing.

The labels are kept as one table of changes. Each micro-batch labels the bookings
whose orders it brought, joined with the static booking and carrier tables and
filtered as in the batch pipeline, and appends them with its number; bookings that
have no label, or lost it, are marked as deleted. A booking's newest row is the
current one (:func:`current`), whether the job runs once or continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import bookings as B
from dockflow.operators.top1 import any_row_per_key, top1_per_key
from dockflow.plans.booking_joins import LABELLED_BOOKINGS_SQL, LATEST_ROW_PER_BOOKING_SQL
from dockflow.session import new_run_dir
from dockflow.sources.tables import read_stream, read_tables
from dockflow.streaming.common import run_available

ORDER_ORDER = [("changeddate", "desc"), ("order_id", "asc")]


def arrivals(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Orders and complete links in one table, told apart by ``kind``."""
    links = links.where(F.col("slotbooking_id").isNotNull() & F.col("order_id").isNotNull())
    return orders.select(F.col("id").alias("order_id"), *B.ORDER_COLS, F.lit("order").alias("kind")).unionByName(
        links.select("slotbooking_id", "order_id", F.lit("link").alias("kind")), allowMissingColumns=True)


def new_pairs(arrived: DataFrame, batch_id: int) -> DataFrame:
    """(booking, order) pairs of which the batch brought the link, the order or both."""
    orders = arrived.where("kind = 'order'").select("order_id", *B.ORDER_COLS, "batch_id")
    links = arrived.where("kind = 'link'").select("slotbooking_id", "order_id", "batch_id")
    own, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
    return links.where(own).drop("batch_id").join(orders.drop("batch_id"), "order_id").unionByName(
        links.where(earlier).drop("batch_id").join(orders.where(own).drop("batch_id"), "order_id"))


def update(orders: DataFrame, links: DataFrame, job_dir: str, slotbooking: DataFrame, carrier: DataFrame,
           slotbooking_carrier: DataFrame, every: str | None = None):
    """Catch up (or, with ``every``, keep running) into ``job_dir``."""
    winners = f"{job_dir}/winners"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("append").partitionBy("batch_id", "kind").parquet(f"{job_dir}/arrived")
        arrived = spark.read.schema(rows.schema).parquet(f"{job_dir}/arrived")
        best = top1_per_key(new_pairs(arrived, batch_id), ["slotbooking_id"], ORDER_ORDER, B.ORDER_COLS)
        best.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(winners)
        written = spark.read.parquet(winners)
        touched = written.where(F.col("batch_id") == batch_id).select("slotbooking_id").distinct()
        known = top1_per_key(written.join(touched, "slotbooking_id", "left_semi"), ["slotbooking_id"],
                             ORDER_ORDER, B.ORDER_COLS).withColumnRenamed("slotbooking_id", "id_1")
        labels = touched.withColumnRenamed("slotbooking_id", "id_1").join(
            label_winners(known, slotbooking, carrier, slotbooking_carrier), "id_1", "left")
        labels.select("id_1", F.lit(batch_id).alias("batch_id"), F.col("punctuality_class").isNull().alias("deleted"),
                      "punctuality_class", "changeddate").write.mode("append").parquet(f"{job_dir}/labels")

    return run_available(arrivals(orders, links).writeStream.foreachBatch(merge),
                         f"{job_dir}/checkpoint", every=every)


def label_winners(winners: DataFrame, slotbooking: DataFrame, carrier: DataFrame,
                  slotbooking_carrier: DataFrame) -> DataFrame:
    """The labels of bookings (id_1) with these winning orders; those without a label are left out."""
    def only(df: DataFrame, key: str) -> DataFrame:
        return df.join(winners.select(F.col("id_1").alias(key)), key, "left_semi")

    bookings = any_row_per_key(only(slotbooking, "id").select(F.col("id").alias("id_1"), *B.BOOKING_COLS),
                               ["id_1"], B.BOOKING_COLS)
    links = only(slotbooking_carrier, "slotbooking_id").where("carrier_id IS NOT NULL")
    carriers = top1_per_key(
        links.join(carrier.select(F.col("id").alias("carrier_id"), *B.CARRIER_COLS), "carrier_id"),
        ["slotbooking_id"], [("carrier_id", "asc")], B.CARRIER_COLS).withColumnRenamed("slotbooking_id", "id_1")
    latest = bookings.join(carriers, "id_1").join(winners, "id_1")
    complete = F.lit(True)
    for c in B.REQUIRED_COLS:
        complete = complete & F.col(c).isNotNull()
    kept = latest.where(complete & (F.col("handling") == F.lit("E02_OUTBOUND")))
    return B.with_label(kept).select("id_1", "punctuality_class", "changeddate")


def current(spark: SparkSession, job_dir: str) -> DataFrame:
    """The current label of every booking that has one."""
    newest = F.max(F.struct("batch_id", "deleted", "punctuality_class", "changeddate")).alias("last")
    return (spark.read.parquet(f"{job_dir}/labels").groupBy("id_1").agg(newest).where("NOT last.deleted")
            .select("id_1", "last.punctuality_class", "last.changeddate"))


def booking_label_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Labels from orders and order links read as streams; other tables static.

    With the ``job_dir`` of an earlier run, only files that came since are read.
    """
    job_dir = job_dir or new_run_dir(spark, "booking_label_stream")
    update(read_stream(spark, data_dir, "transport_order"), read_stream(spark, data_dir, "slotbooking_order"),
           job_dir, **read_tables(spark, data_dir, "slotbooking", "carrier", "slotbooking_carrier"))
    return current(spark, job_dir)


# --- DuckDB statement of the same result ----------------------------------------------------

BOOKING_LABEL_STREAM_SQL = f"""
SELECT l.id_1, l.punctuality_class, w.changeddate
FROM ({LABELLED_BOOKINGS_SQL}) l JOIN ({LATEST_ROW_PER_BOOKING_SQL}) w USING (id_1)
"""
