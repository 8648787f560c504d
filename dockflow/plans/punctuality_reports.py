"""Reports over the labelled outbound bookings.

All of them start from the same plan: the five exports joined, one winning row
per booking, the completeness and outbound filters, and the label. Carrier
codes and product categories are grouped exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.calendar import is_weekend_of
from dockflow.functions.punctuality import OUTBOUND
from dockflow.operators.rolling import trailing_share
from dockflow.plans.common import booking_tables, labelled
from dockflow.plans.booking_joins import LABELLED_BOOKINGS_SQL, BOOKING_CARRIER_JOIN_SQL
from dockflow.sources.tables import read_table

CLASS_COLUMN = "punctuality_class"


def _class_counts() -> list:
    return [F.count("*").alias("bookings"),
            F.count(F.when(F.col(CLASS_COLUMN) == -1, 1)).alias("early"),
            F.count(F.when(F.col(CLASS_COLUMN) == 0, 1)).alias("on_time"),
            F.count(F.when(F.col(CLASS_COLUMN) == 1, 1)).alias("late")]


def carrier_punctuality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per (carrier code, class). One row per labelled booking feeds it,
    so a plain count is the number of distinct bookings."""
    return (labelled(spark, data_dir)
            .groupBy("code", "punctuality_class")
            .agg(F.count("*").alias("bookings")))


def top_late_carriers(spark: SparkSession, data_dir: str, k: int = 10,
                      min_bookings: int = 30) -> DataFrame:
    """The k carrier codes with the highest late share among codes with at
    least ``min_bookings`` labelled bookings. A top-k report: the limit is
    the feature."""
    per_code = (labelled(spark, data_dir).groupBy("code")
                .agg(F.count("*").alias("bookings"),
                     F.count(F.when(F.col(CLASS_COLUMN) == 1, 1)).alias("late"))
                .where(F.col("bookings") >= min_bookings)
                .withColumn("late_share", F.col("late") / F.col("bookings")))
    order = [F.col("late_share").desc(), F.col("bookings").desc(), F.col("code").asc()]
    top = per_code.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "code", "bookings", "late", "late_share")


def approx_distinct_carriers_per_day(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct carriers with bookings starting on each day (HyperLogLog++)."""
    t = booking_tables(spark, data_dir)
    links = t["slotbooking_carrier"].where(F.col("slotbooking_id").isNotNull()
                                           & F.col("carrier_id").isNotNull())
    carriers = t["carrier"].select(F.col("id").alias("carrier_id"))
    bookings = (t["slotbooking"].where(F.col("startdate").isNotNull())
                .select(F.col("id").alias("slotbooking_id"), F.to_date("startdate").alias("day")))
    joined = links.join(carriers, "carrier_id").join(bookings, "slotbooking_id")
    return joined.groupBy("day").agg(F.approx_count_distinct("carrier_id", rsd).alias("carriers"))


def punctuality_quantiles_by_carrier(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of raw punctuality per code.

    ``percentile_approx`` keeps a mergeable summary per group, so a carrier
    with a fifth of all bookings is summarised partially on every map task;
    ``accuracy`` = 10000 bounds the rank error by n / 10000.
    """
    q = F.percentile_approx("punctuality", [0.1, 0.5, 0.9], accuracy)
    return (labelled(spark, data_dir).groupBy("code")
            .agg(F.count("*").alias("bookings"), q.alias("q"))
            .select("code", "bookings", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def dock_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct booked appointments, and outbound ones, per day and start hour."""
    return dock_hour_load_of(read_table(spark, data_dir, "slotbooking"))


def dock_hour_load_of(slotbooking: DataFrame) -> DataFrame:
    per_booking = (slotbooking.where(F.col("startdate").isNotNull())
                   .select(F.to_date("startdate").alias("day"),
                           F.hour("startdate").alias("hour"), "id",
                           (F.col("handling") == F.lit(OUTBOUND)).alias("is_out"))
                   .groupBy("day", "hour", "id")
                   .agg(F.max(F.coalesce("is_out", F.lit(False))).alias("is_out")))
    return per_booking.groupBy("day", "hour").agg(
        F.count("*").alias("bookings"),
        F.count(F.when(F.col("is_out"), 1)).alias("outbound"))


def carrier_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly class counts and late share per carrier code."""
    return (labelled(spark, data_dir)
            .groupBy("code", F.date_format("startdate", "yyyy-MM").alias("month"))
            .agg(*_class_counts())
            .withColumn("late_share", F.col("late") / F.col("bookings")))


def punctuality_by_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class mix and mean punctuality minutes by start hour."""
    return (labelled(spark, data_dir).groupBy(F.hour("startdate").alias("hour"))
            .agg(*_class_counts(), F.avg("punctuality").alias("mean_punctuality")))


def punctuality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class mix and mean punctuality minutes by product category."""
    return (labelled(spark, data_dir).groupBy("productcategory")
            .agg(*_class_counts(), F.avg("punctuality").alias("mean_punctuality")))


def weekend_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares of weekend starts against weekday starts."""
    counts = (labelled(spark, data_dir).groupBy(is_weekend_of("startdate"))
              .agg(*_class_counts()))
    return counts.select("startdate_is_weekend", "bookings",
                         (F.col("early") / F.col("bookings")).alias("share_early"),
                         (F.col("on_time") / F.col("bookings")).alias("share_on_time"),
                         (F.col("late") / F.col("bookings")).alias("share_late"))


def empirical_slot_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed class shares per (carrier code, start hour): a history-based
    probability matrix."""
    counts = (labelled(spark, data_dir)
              .groupBy("code", F.hour("startdate").alias("hour")).agg(*_class_counts()))
    return counts.select("code", "hour", "bookings",
                         (F.col("early") / F.col("bookings")).alias("p_minus1"),
                         (F.col("on_time") / F.col("bookings")).alias("p_0"),
                         (F.col("late") / F.col("bookings")).alias("p_1"))


def carrier_rolling_late_rate(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """Per booking, its carrier's late share over the carrier's last ``window``
    labelled bookings up to and including it (ordered by startdate, id_1)."""
    rows = labelled(spark, data_dir).select(
        "code", "id_1", "startdate", (F.col(CLASS_COLUMN) == 1).cast("int").alias("is_late"))
    out = trailing_share(rows, key="code", chunk=F.to_date("startdate"),
                         order=["startdate", "id_1"], value="is_late", window=window)
    return out.select("code", "id_1", "startdate", F.col("window_size").cast("int"),
                      F.col("share").alias("late_share"))


# --- DuckDB statements of the same results -------------------------------------------------

CARRIER_PUNCTUALITY_COUNTS_SQL = f"""
SELECT code, punctuality_class, count(DISTINCT id_1) AS bookings
FROM ({LABELLED_BOOKINGS_SQL}) GROUP BY code, punctuality_class
"""

TOP_LATE_CARRIERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY late_share DESC, bookings DESC, code) AS INTEGER) AS rank,
       code, bookings, late, late_share
FROM (SELECT code, count(*) AS bookings, count(*) FILTER (WHERE punctuality_class = 1) AS late,
             count(*) FILTER (WHERE punctuality_class = 1) / count(*) AS late_share
      FROM ({LABELLED_BOOKINGS_SQL}) GROUP BY code HAVING count(*) >= 30)
ORDER BY rank LIMIT 10
"""

DOCK_HOUR_LOAD_SQL = """
SELECT CAST(startdate AS DATE) AS day, CAST(hour(startdate) AS INTEGER) AS hour,
       count(DISTINCT id) AS bookings,
       count(DISTINCT id) FILTER (WHERE handling = 'E02_OUTBOUND') AS outbound
FROM slotbooking WHERE startdate IS NOT NULL GROUP BY ALL
"""

_CLASS_COUNTS_SQL = """count(*) AS bookings,
       count(*) FILTER (WHERE punctuality_class = -1) AS early,
       count(*) FILTER (WHERE punctuality_class = 0) AS on_time,
       count(*) FILTER (WHERE punctuality_class = 1) AS late"""

CARRIER_MONTHLY_PUNCTUALITY_SQL = f"""
SELECT code, strftime(startdate, '%Y-%m') AS month, {_CLASS_COUNTS_SQL},
       count(*) FILTER (WHERE punctuality_class = 1) / count(*) AS late_share
FROM ({LABELLED_BOOKINGS_SQL}) GROUP BY ALL
"""

PUNCTUALITY_BY_START_HOUR_SQL = f"""
SELECT CAST(hour(startdate) AS INTEGER) AS hour, {_CLASS_COUNTS_SQL},
       avg(punctuality) AS mean_punctuality
FROM ({LABELLED_BOOKINGS_SQL}) GROUP BY ALL
"""

PUNCTUALITY_BY_CATEGORY_SQL = f"""
SELECT productcategory, {_CLASS_COUNTS_SQL}, avg(punctuality) AS mean_punctuality
FROM ({LABELLED_BOOKINGS_SQL}) GROUP BY ALL
"""

WEEKEND_PUNCTUALITY_SQL = f"""
SELECT startdate_is_weekend, count(*) AS bookings,
       count(*) FILTER (WHERE punctuality_class = -1) / count(*) AS share_early,
       count(*) FILTER (WHERE punctuality_class = 0) / count(*) AS share_on_time,
       count(*) FILTER (WHERE punctuality_class = 1) / count(*) AS share_late
FROM (SELECT *, CAST(CASE WHEN isodow(startdate) >= 6 THEN 1 ELSE 0 END AS INTEGER)
                  AS startdate_is_weekend FROM ({LABELLED_BOOKINGS_SQL}))
GROUP BY ALL
"""

EMPIRICAL_SLOT_PROBABILITIES_SQL = f"""
SELECT code, CAST(hour(startdate) AS INTEGER) AS hour, count(*) AS bookings,
       count(*) FILTER (WHERE punctuality_class = -1) / count(*) AS p_minus1,
       count(*) FILTER (WHERE punctuality_class = 0) / count(*) AS p_0,
       count(*) FILTER (WHERE punctuality_class = 1) / count(*) AS p_1
FROM ({LABELLED_BOOKINGS_SQL}) GROUP BY ALL
"""

CARRIER_ROLLING_LATE_RATE_SQL = f"""
SELECT code, id_1, startdate,
       CAST(count(*) OVER w AS INTEGER) AS window_size,
       avg(CASE WHEN punctuality_class = 1 THEN 1.0 ELSE 0.0 END) OVER w AS late_share
FROM ({LABELLED_BOOKINGS_SQL})
WINDOW w AS (PARTITION BY code ORDER BY startdate, id_1 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""
