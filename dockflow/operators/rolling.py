"""Trailing-window shares that survive a hot key.

``avg(x) OVER (PARTITION BY key ORDER BY t ROWS 29 PRECEDING)`` sorts all rows
of a key in one task; one carrier serving a fifth of all bookings makes that
task a fifth of the job. Here the rows of a key are cut into chunks that are
monotone in the order (for example the day of the timestamp):

1. per (key, chunk): row count and value sum -- a small aggregate;
2. per key: running totals over its chunks -- a window over that small table;
3. per (key, chunk): local row number and running sum -- each window holds one
   chunk only;
4. global position g and running sum S(g) = chunk offset + local value;
5. the trailing sum over the last w rows is S(g) - S(g - w), where S(g - w) is
   found by an equi-join on (key, g - w), which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.materialize import materialize


def trailing_share(df: DataFrame, key: str, chunk: Column, order: Sequence[str],
                   value: str, window: int) -> DataFrame:
    """Add ``window_size`` and ``share`` = mean of ``value`` over the row and
    up to ``window - 1`` rows of the same key immediately before it.

    ``chunk`` must be non-decreasing in ``order`` within a key.
    """
    # The input is used by several branches; writing it once keeps the
    # upstream joins from running again for each of them.
    rows = materialize(df.withColumn("__chunk", chunk), "trailing_rows")
    stats = rows.groupBy(key, "__chunk").agg(F.count("*").alias("__n"),
                                              F.sum(value).alias("__s"))
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(key, "__chunk",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
                           F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__off_s"))
    within = Window.partitionBy(key, "__chunk").orderBy(*order)
    local = rows.withColumn("__rn", F.row_number().over(within)) \
                .withColumn("__cs", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    positioned = (local.join(offsets, [key, "__chunk"])
                  .withColumn("__g", F.col("__off_n") + F.col("__rn"))
                  .withColumn("__cum", F.col("__off_s") + F.col("__cs")))
    earlier = positioned.select(key, (F.col("__g") + F.lit(window)).alias("__g"),
                                F.col("__cum").alias("__cum_prev"))
    out = positioned.join(earlier, [key, "__g"], "left")
    size = F.least(F.col("__g"), F.lit(window))
    return (out.withColumn("window_size", size)
               .withColumn("share", (F.col("__cum") - F.coalesce("__cum_prev", F.lit(0))) / size)
               .drop("__chunk", "__off_n", "__off_s", "__rn", "__cs", "__g", "__cum", "__cum_prev"))
