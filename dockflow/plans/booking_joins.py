"""Jobs over the booking join chain, from link joins to the labelled bookings.

Each job has a DuckDB statement beside it (``*_SQL``) that states the same
result over views named after the export tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import punctuality as P
from dockflow.operators import bookings as B
from dockflow.plans.common import booking_tables, labelled, latest
from dockflow.sources.tables import read_tables


def booking_carrier_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings joined to carriers through the booking-carrier link."""
    t = booking_tables(spark, data_dir)
    return B.booking_carrier_join(t["slotbooking"], t["carrier"], t["slotbooking_carrier"])


def booking_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings joined to orders through the booking-order link."""
    t = booking_tables(spark, data_dir)
    return B.booking_order_join(t["slotbooking"], t["transport_order"], t["slotbooking_order"])


def booking_candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every carrier row of a booking paired with every order row of it."""
    t = booking_tables(spark, data_dir)
    return B.booking_candidate_rows(t["slotbooking"], t["carrier"], t["transport_order"],
                                    t["slotbooking_carrier"], t["slotbooking_order"])


def latest_row_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candidate row of each booking, unfiltered."""
    return latest(spark, data_dir)


def complete_outbound_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose winning row is complete and exactly outbound."""
    return B.complete_outbound(latest(spark, data_dir))


def punctuality_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The early (-1) / on-time (0) / late (1) label of each complete outbound booking."""
    t = booking_tables(spark, data_dir)
    latest_rows = B.latest_row_per_booking(t["slotbooking"], t["carrier"], t["transport_order"],
                                           t["slotbooking_carrier"], t["slotbooking_order"])
    return B.with_label(B.complete_outbound(latest_rows)).select(
        "id_1", "punctuality_rounded", "duration_rounded", "hour_bucket", "punctuality_class")


def punctuality_hour_buckets(spark: SparkSession, data_dir: str,
                             lo: int = P.HOUR_BUCKET_RANGE[0],
                             hi: int = P.HOUR_BUCKET_RANGE[1]) -> DataFrame:
    """Complete outbound bookings whose unclamped hour bucket lies in [lo, hi]."""
    t = booking_tables(spark, data_dir)
    latest_rows = B.latest_row_per_booking(t["slotbooking"], t["carrier"], t["transport_order"],
                                           t["slotbooking_carrier"], t["slotbooking_order"])
    return (B.with_label(B.complete_outbound(latest_rows))
            .where(F.col("hour_bucket").between(lo, hi))
            .select("id_1", "hour_bucket"))


def booking_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking id: carrier rows, order rows and candidate rows the joins yield.

    Computed from per-key counts, never from the joined rows: the standing
    booking's c x o candidates are counted, not built.
    """
    t = booking_tables(spark, data_dir)
    sb = t["slotbooking"].groupBy(F.col("id").alias("booking_id")).agg(F.count("*").alias("n_sb"))
    carrier_ids = t["carrier"].groupBy(F.col("id").alias("carrier_id")).agg(F.count("*").alias("n_c"))
    order_ids = t["transport_order"].groupBy(F.col("id").alias("order_id")).agg(F.count("*").alias("n_o"))
    c_links = (t["slotbooking_carrier"].join(carrier_ids, "carrier_id", "inner")
               .groupBy(F.col("slotbooking_id").alias("booking_id"))
               .agg(F.sum("n_c").alias("c_links")))
    o_links = (t["slotbooking_order"].join(order_ids, "order_id", "inner")
               .groupBy(F.col("slotbooking_id").alias("booking_id"))
               .agg(F.sum("n_o").alias("o_links")))
    out = (sb.join(c_links, "booking_id", "left").join(o_links, "booking_id", "left")
           .select("booking_id",
                   (F.col("n_sb") * F.coalesce("c_links", F.lit(0))).cast("bigint").alias("carrier_rows"),
                   (F.col("n_sb") * F.coalesce("o_links", F.lit(0))).cast("bigint").alias("order_rows")))
    return out.withColumn("candidate_rows", F.col("carrier_rows") * F.col("order_rows"))


def bookings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows in (id_1 asc, changeddate desc nulls last, carrier_id, order_id)
    order with their 1-based position.

    A global sort is a range-partitioned shuffle; the position is the row
    number inside each range partition plus the sizes of the partitions
    before it, so no single task numbers the whole table.
    """
    from dockflow.operators.ordering import global_rank
    rows = booking_candidate_rows(spark, data_dir).select("id_1", "carrier_id", "order_id", "changeddate")
    order = [F.col("id_1").asc(), F.col("changeddate").desc_nulls_last(),
             F.col("carrier_id").asc(), F.col("order_id").asc()]
    return global_rank(rows, order, "sort_rank").select(
        "sort_rank", "id_1", "carrier_id", "order_id", "changeddate")


def order_labels_via_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking feature columns paired with the order label column, no keys."""
    t = booking_tables(spark, data_dir)
    link = t["slotbooking_order"].where(F.col("slotbooking_id").isNotNull() & F.col("order_id").isNotNull())
    feats = t["slotbooking"].select(F.col("id").alias("slotbooking_id"), "startdate", "palletamount", "duration")
    labels = t["transport_order"].select(F.col("id").alias("order_id"), "punctuality")
    return (link.join(labels, "order_id", "inner").join(feats, "slotbooking_id", "inner")
            .select("startdate", "palletamount", "duration", "punctuality"))


def carrier_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: distinct booking windows and day windows configured for it."""
    t = read_tables(spark, data_dir, "bookingwindow", "bookingwindow_carrier", "carrier")
    joined = (t["bookingwindow"].join(t["bookingwindow_carrier"], "bookingwindow_id", "inner")
              .join(t["carrier"].withColumnRenamed("id", "carrier_id"), "carrier_id", "inner"))
    return joined.groupBy("carrier_id", "code", "name").agg(
        F.countDistinct("bookingwindow_id").alias("booking_windows"),
        F.countDistinct("daywindow_id").alias("day_windows"))


def booking_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """After which weekly export each booking got, changed or lost its punctuality class."""
    t = booking_tables(spark, data_dir) | read_tables(spark, data_dir, "slotbooking_arrival", "order_arrival")
    return B.label_history(**t)


# --- DuckDB statements of the same results -------------------------------------------------

BOOKING_CARRIER_JOIN_SQL = """
SELECT l.slotbooking_id, l.carrier_id, b.id AS id_1, b.startdate, b.palletamount, b.handling,
       b.duration, b.status, b.remark, c.id AS id_2, c.code, c.name
FROM slotbooking_carrier l
JOIN slotbooking b ON l.slotbooking_id = b.id
JOIN carrier c ON l.carrier_id = c.id
"""

BOOKING_ORDER_JOIN_SQL = """
SELECT l.slotbooking_id, l.order_id, b.id AS id_1, b.startdate, b.handling, b.duration,
       o.id AS id_2, o.productcategory, o.loadingpta, o.punctuality, o.changeddate
FROM slotbooking_order l
JOIN slotbooking b ON l.slotbooking_id = b.id
JOIN transport_order o ON l.order_id = o.id
"""

BOOKING_CANDIDATE_ROWS_SQL = f"""
WITH bc AS ({BOOKING_CARRIER_JOIN_SQL}), bo AS ({BOOKING_ORDER_JOIN_SQL})
SELECT bc.id_1, bc.carrier_id, bo.order_id, bc.startdate, bc.palletamount, bc.handling,
       bc.duration, bc.code, bc.name, bo.productcategory, bo.loadingpta, bo.punctuality,
       bo.changeddate
FROM bc JOIN bo ON bc.id_1 = bo.id_1
"""

LATEST_ROW_PER_BOOKING_SQL = f"""
SELECT id_1, carrier_id, order_id, startdate, palletamount, handling, duration, code, name,
       productcategory, loadingpta, punctuality, changeddate
FROM ({BOOKING_CANDIDATE_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY id_1
                           ORDER BY changeddate DESC NULLS LAST, carrier_id, order_id) = 1
"""

COMPLETE_OUTBOUND_BOOKINGS_SQL = f"""
SELECT id_1, startdate, palletamount, duration, code, name, productcategory, loadingpta,
       punctuality
FROM ({LATEST_ROW_PER_BOOKING_SQL})
WHERE startdate IS NOT NULL AND palletamount IS NOT NULL AND handling IS NOT NULL
  AND duration IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL
  AND productcategory IS NOT NULL AND loadingpta IS NOT NULL AND punctuality IS NOT NULL
  AND handling = 'E02_OUTBOUND'
"""

# The label: halves round to even, floor of true division, clamp to -1..1.
LABELLED_BOOKINGS_SQL = f"""
SELECT *, CAST(CASE WHEN hour_bucket < 0 THEN -1 WHEN hour_bucket > 0 THEN 1 ELSE 0 END AS INTEGER)
            AS punctuality_class
FROM (
  SELECT *, CAST(floor(CASE WHEN punctuality_rounded > 0
                            THEN punctuality_rounded - duration_rounded
                            ELSE punctuality_rounded END / 60.0) AS BIGINT) AS hour_bucket
  FROM (
    SELECT *, CAST(round_even(punctuality, 0) AS BIGINT) AS punctuality_rounded,
              CAST(round_even(duration, 0) AS BIGINT) AS duration_rounded
    FROM ({COMPLETE_OUTBOUND_BOOKINGS_SQL})
  )
)
"""

PUNCTUALITY_CLASS_SQL = f"""
SELECT id_1, punctuality_rounded, duration_rounded, hour_bucket, punctuality_class
FROM ({LABELLED_BOOKINGS_SQL})
"""

PUNCTUALITY_HOUR_BUCKETS_SQL = f"""
SELECT id_1, hour_bucket FROM ({LABELLED_BOOKINGS_SQL}) WHERE hour_bucket BETWEEN -48 AND 24
"""

BOOKING_JOIN_FANOUT_SQL = f"""
WITH bc AS ({BOOKING_CARRIER_JOIN_SQL}), bo AS ({BOOKING_ORDER_JOIN_SQL}),
ids AS (SELECT DISTINCT id AS booking_id FROM slotbooking),
c AS (SELECT id_1, count(*) AS n FROM bc GROUP BY id_1),
o AS (SELECT id_1, count(*) AS n FROM bo GROUP BY id_1)
SELECT ids.booking_id, coalesce(c.n, 0) AS carrier_rows, coalesce(o.n, 0) AS order_rows,
       coalesce(c.n, 0) * coalesce(o.n, 0) AS candidate_rows
FROM ids LEFT JOIN c ON ids.booking_id = c.id_1 LEFT JOIN o ON ids.booking_id = o.id_1
"""

ORDER_LABELS_VIA_LINK_SQL = """
SELECT b.startdate, b.palletamount, b.duration, o.punctuality
FROM slotbooking b
JOIN slotbooking_order l ON l.slotbooking_id = b.id
JOIN transport_order o ON l.order_id = o.id
"""

CARRIER_DAY_WINDOWS_SQL = """
SELECT c.id AS carrier_id, c.code, c.name,
       count(DISTINCT w.bookingwindow_id) AS booking_windows,
       count(DISTINCT w.daywindow_id) AS day_windows
FROM bookingwindow w
JOIN bookingwindow_carrier bc ON w.bookingwindow_id = bc.bookingwindow_id
JOIN carrier c ON bc.carrier_id = c.id
GROUP BY c.id, c.code, c.name
"""

# Labels every booking anew for each export, over the rows that came by then.
BOOKING_LABEL_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT export_no FROM (SELECT export_no FROM slotbooking_arrival UNION ALL
                                           SELECT export_no FROM order_arrival)),
ba AS (SELECT slotbooking_id, min(export_no) AS since FROM slotbooking_arrival GROUP BY ALL),
oa AS (SELECT order_id, min(export_no) AS since FROM order_arrival GROUP BY ALL),
c AS (SELECT l.slotbooking_id, c.id AS carrier_id, c.code, c.name
      FROM slotbooking_carrier l JOIN carrier c ON l.carrier_id = c.id),
r AS (SELECT b.id AS id_1, e.export_no, b.startdate, b.palletamount, b.handling, b.duration, c.code, c.name,
             o.productcategory, o.loadingpta, round_even(o.punctuality, 0) AS p, round_even(b.duration, 0) AS d
      FROM slotbooking b JOIN ba ON ba.slotbooking_id = b.id JOIN c ON c.slotbooking_id = b.id
      JOIN slotbooking_order l ON l.slotbooking_id = b.id JOIN transport_order o ON o.id = l.order_id
      JOIN oa ON oa.order_id = o.id JOIN e ON e.export_no >= ba.since AND e.export_no >= oa.since
      QUALIFY row_number() OVER (PARTITION BY b.id, e.export_no
                                 ORDER BY o.changeddate DESC NULLS LAST, c.carrier_id, o.id) = 1),
k AS (SELECT id_1, export_no, CASE
        WHEN startdate IS NULL OR palletamount IS NULL OR code IS NULL OR name IS NULL OR productcategory IS NULL
             OR loadingpta IS NULL OR p IS NULL OR d IS NULL OR handling IS DISTINCT FROM 'E02_OUTBOUND' THEN NULL
        ELSE CAST(sign(floor(CASE WHEN p > 0 THEN p - d ELSE p END / 60)) AS INTEGER) END AS punctuality_class
      FROM r),
h AS (SELECT *, lag(punctuality_class) OVER (PARTITION BY id_1 ORDER BY export_no) AS previous_class FROM k)
SELECT id_1, export_no, previous_class, punctuality_class FROM h
WHERE previous_class IS DISTINCT FROM punctuality_class
"""
