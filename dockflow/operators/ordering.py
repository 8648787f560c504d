"""Global positions without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves the whole table
into one task. Instead the rows are range-partitioned by the sort keys and
sorted inside each partition; a row's position is its place inside its
partition plus the number of rows in all earlier partitions. The partition
sizes are a tiny aggregate, broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.materialize import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "row_index",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the position of each row under ``order``, counting from ``start``.

    Rows equal in every ordering term get consecutive positions in an
    unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once in order, with positions inside each partition: sizes and rows
    # then come from the same partitions, whatever is recomputed later.
    ranged = materialize(
        materialize(df, "global_rank_input").repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__mid"), _LOCAL_BITS))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))),
        "global_rank_rows")
    sizes = ranged.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    out = ranged.join(F.broadcast(offsets), "__part")
    return (out.withColumn(name, (F.col("__offset") + F.col("__local") + start).cast("bigint"))
               .drop("__mid", "__part", "__local", "__offset"))
