"""How docks and booking windows are used: peak occupancy per day, bookings per recurring window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.occupancy import daily_peaks, hourly_peaks, micros
from dockflow.operators.shifts import on_duty, shift_starts
from dockflow.sources.tables import read_table, read_tables


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """start and minutes of each booking's time at a dock."""
    minutes = F.col("duration")
    stays = read_table(spark, data_dir, "slotbooking").where(
        F.col("startdate").isNotNull() & (minutes > 0) & ~F.isnan(minutes) & (minutes < float("inf")))
    return stays.select("id", F.col("startdate").alias("start"), minutes.alias("minutes")).distinct()


def dock_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most bookings at the docks at one moment, and when: the docks that were needed."""
    return daily_peaks(_stays(spark, data_dir))


def dock_shift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and hour, the workers needed at the docks, and the fewest eight-hour shifts that provide them."""
    plan = hourly_peaks(_stays(spark, data_dir)).withColumn("starts", shift_starts(F.col("peaks")))
    plan = plan.select("day", F.inline(F.arrays_zip(F.sequence(F.lit(0), F.lit(23)).alias("hour"),
                                                    F.col("peaks").alias("needed"), F.col("starts").alias("starting"),
                                                    on_duty(F.col("starts")).alias("on_duty"))))
    return plan.toDF("day", "hour", "needed", "starting", "on_duty")


def carrier_window_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking window of a carrier: its day windows, those in use, and the bookings started in them.

    Day windows recur every week, so bookings meet them by carrier and weekday, and
    then by the time of day. Windows are master data; only bookings are many.
    """
    t = read_tables(spark, data_dir, "bookingwindow", "bookingwindow_carrier", "carrier", "daywindow",
                    "slotbooking", "slotbooking_carrier")
    windows = (t["bookingwindow"].join(t["bookingwindow_carrier"], "bookingwindow_id")
               .join(t["carrier"].select(F.col("id").alias("carrier_id"), "code"), "carrier_id"))
    minute = 60_000_000
    times = windows.join(t["daywindow"], "daywindow_id").select(
        "bookingwindow_id", "daywindow_id", "carrier_id", "weekday",
        (F.col("opens_minute").cast("long") * minute).alias("opens"),
        (F.col("closes_minute").cast("long") * minute).alias("closes"))
    starts = t["slotbooking"].where("startdate IS NOT NULL").select(
        F.col("id").alias("slotbooking_id"), (F.weekday("startdate") + 1).alias("weekday"),
        F.pmod(micros(F.col("startdate")), F.lit(24 * 60 * minute)).alias("at"))
    used = (starts.join(t["slotbooking_carrier"], "slotbooking_id").join(times, ["carrier_id", "weekday"])
            .where("at >= opens AND at < closes").groupBy("bookingwindow_id")
            .agg(F.count_distinct("daywindow_id").alias("day_windows_used"),
                 F.count_distinct("slotbooking_id").alias("bookings")))
    per_window = windows.groupBy("carrier_id", "code", "bookingwindow_id").agg(
        F.count_distinct("daywindow_id").alias("day_windows"))
    return per_window.join(used, "bookingwindow_id", "left").select(
        "carrier_id", "code", "bookingwindow_id", "day_windows",
        F.coalesce("day_windows_used", F.lit(0)).alias("day_windows_used"),
        F.coalesce("bookings", F.lit(0)).alias("bookings"))


# --- DuckDB statements of the same results -------------------------------------------------

# Counts the stays under way at every midnight and every start of a stay.
DOCK_PEAK_OCCUPANCY_SQL = """
WITH s AS (SELECT DISTINCT id, startdate AS a, startdate + to_microseconds(CAST(round(duration * 60000000) AS BIGINT)) AS b
           FROM slotbooking WHERE startdate IS NOT NULL AND duration > 0 AND isfinite(duration)),
m AS (SELECT DISTINCT a AS moment FROM s UNION SELECT DISTINCT date_trunc('day', a) FROM s),
n AS (SELECT moment, count(*) FILTER (WHERE a IS NOT NULL) AS peak
      FROM m LEFT JOIN s ON a <= moment AND b > moment GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, peak, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY peak DESC, moment) = 1
"""

# The workers needed per hour, without the shifts: several schedules can be the best.
HOURLY_NEED_SQL = """
WITH s AS (SELECT DISTINCT id, startdate AS a, startdate + to_microseconds(CAST(round(duration * 60000000) AS BIGINT)) AS b
           FROM slotbooking WHERE startdate IS NOT NULL AND duration > 0 AND isfinite(duration)),
h AS (SELECT DISTINCT date_trunc('day', a) + to_hours(hour) AS moment FROM s, range(24) r(hour)),
m AS (SELECT moment FROM h UNION SELECT a FROM s),
n AS (SELECT moment, count(*) FILTER (WHERE a IS NOT NULL) AS stays
      FROM m LEFT JOIN s ON a <= moment AND b > moment GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(hour(moment) AS INTEGER) AS hour, max(stays) AS needed FROM n GROUP BY ALL
"""

CARRIER_WINDOW_UTILISATION_SQL = """
WITH w AS (SELECT DISTINCT c.id AS carrier_id, c.code, w.bookingwindow_id, w.daywindow_id
           FROM bookingwindow w JOIN bookingwindow_carrier bc USING (bookingwindow_id) JOIN carrier c ON bc.carrier_id = c.id),
u AS (SELECT w.bookingwindow_id, w.daywindow_id, b.id
      FROM w JOIN daywindow d USING (daywindow_id) JOIN slotbooking_carrier l ON l.carrier_id = w.carrier_id
      JOIN slotbooking b ON b.id = l.slotbooking_id AND isodow(b.startdate) = d.weekday
       AND b.startdate - date_trunc('day', b.startdate) >= to_minutes(d.opens_minute)
       AND b.startdate - date_trunc('day', b.startdate) < to_minutes(d.closes_minute))
SELECT carrier_id, code, bookingwindow_id, count(DISTINCT w.daywindow_id) AS day_windows,
       count(DISTINCT u.daywindow_id) AS day_windows_used, count(DISTINCT u.id) AS bookings
FROM w LEFT JOIN u USING (bookingwindow_id) GROUP BY ALL
"""
