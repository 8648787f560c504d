"""How many stays are under way at the same moment.

The number changes only where a stay starts or ends. These changes are summed per
moment, and added up on three levels: within an hour, over the hours of a block,
and over the blocks. So stays that last over midnight, or for weeks, are carried
on as a number, and no task sorts more than an hour's moments, a block's hours or
the list of blocks, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # in microseconds
BLOCK = 1000  # in hours


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without a zone."""
    second = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return day * (24 * HOUR) + F.hour(time) * HOUR + F.minute(time).cast("long") * 60_000_000 + second


def _before(name: str, of: str, by: str) -> Column:
    over = Window.partitionBy(of) if of else Window.partitionBy()
    return F.coalesce(F.sum(name).over(over.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _changes(stays: DataFrame) -> DataFrame:
    """at, change and starts: one more stay where one starts, one less where it ends, and each such day's midnight."""
    start = micros(F.col("start"))
    # Ends beyond the calendar are all the same.
    length = F.greatest(F.round(F.least(F.col("minutes") * 60_000_000, F.lit(1e18))).cast("long"), F.lit(1))
    at_midnight = F.floor(start / (24 * HOUR)) * (24 * HOUR)
    return stays.select(F.inline(F.array(*(
        F.struct(at.alias("at"), F.lit(n).alias("change"), F.lit(n >= 0).alias("starts"))
        for at, n in ((start, 1), (start + length, -1), (at_midnight, 0))))))


def _peaks_by_hour(changes: DataFrame) -> DataFrame:
    """hour, peak (the most stays after one of its changes, and minus that moment) and starts of each hour with changes."""
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (moments.withColumn("stays", F.sum("change").over(within)).groupBy("hour")
             .agg(F.sum("change").alias("change"), F.max(F.struct("stays", -F.col("at"))).alias("most"),
                  F.max("starts").alias("starts"))
             .withColumn("block", F.floor(F.col("hour") / BLOCK)))
    blocks = hours.groupBy("block").agg(F.sum("change").alias("change"))
    blocks = blocks.select("block", _before("change", "", "block").alias("carried"))
    peak = F.struct((F.col("most.stays") + F.col("before") + F.col("carried")).alias("stays"), F.col("most.col2").alias("at"))
    return hours.withColumn("before", _before("change", "block", "hour")).join(blocks, "block").select(
        "hour", peak.alias("peak"), "starts")


def _date(day: str) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.col(day))


def daily_peaks(stays: DataFrame) -> DataFrame:
    """day, peak and peak_at of each day on which one of ``stays`` starts.

    A stay is a row with ``start``, a timestamp without a zone, and ``minutes``
    above 0; it is over at its end. ``peak_at`` is the day's first moment with the most stays.
    """
    days = (_peaks_by_hour(_changes(stays)).groupBy(F.floor(F.col("hour") / 24).cast("int").alias("day"))
            .agg(F.max("peak").alias("peak"), F.max("starts").alias("starts")).where("starts"))
    day = _date("day")
    seconds = (-F.col("peak.at") - F.col("day") * F.lit(24 * HOUR)).cast("decimal(18,0)") / 1_000_000
    return days.select(day.alias("day"), F.col("peak.stays").cast("long").alias("peak"),
                       (day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).alias("peak_at"))


def hourly_peaks(stays: DataFrame) -> DataFrame:
    """day and peaks, the most stays at one moment of each of its 24 hours, of each day on which one of ``stays`` starts."""
    changes = _changes(stays)
    # Every full hour of such a day counts as a moment, so hours without a change have a row too.
    days = changes.where("starts").select((F.floor(F.col("at") / (24 * HOUR)) * 24).alias("hour")).distinct()
    full_hours = days.select(F.explode(F.sequence("hour", F.col("hour") + 23)).alias("hour")).select(
        (F.col("hour") * HOUR).alias("at"), F.lit(0).alias("change"), F.lit(True).alias("starts"))
    hours = _peaks_by_hour(changes.unionByName(full_hours)).where("starts")
    per_day = hours.groupBy(F.floor(F.col("hour") / 24).cast("int").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("hour", F.col("peak.stays").cast("long").alias("stays")))).alias("hours"))
    return per_day.select(_date("day").alias("day"), F.col("hours.stays").alias("peaks"))
