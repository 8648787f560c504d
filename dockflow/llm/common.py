"""Small helpers that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(column: str = "text") -> Column:
    """The text, a null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def passing_buckets(keys: DataFrame, *columns: str, bits: int = 20) -> DataFrame:
    """The distinct buckets that ``keys`` fall in: at most ``2**bits`` rows of one long.

    A join with them lets pass every row whose key is in ``keys`` and few
    others. The bound on their number holds for any input, so they can be
    broadcast; once most buckets are in use the filter saves less, but what
    follows it must check each row anyway.
    """
    return F.broadcast(keys.select(bucket_of(*columns, bits=bits).alias("bucket")).distinct())


def bucket_of(*columns: str | Column, bits: int = 20) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << bits))


def split_by_key(rows: DataFrame, keys: DataFrame, column: str, key: str = "doc_id",
                 ) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` surely isn't in ``keys``, and those where it may be.

    Long texts of the first kind needn't be shuffled to look their keys up.
    """
    bucket = unused_name(rows, "bucket")
    used = F.broadcast(passing_buckets(keys, key).withColumnRenamed("bucket", bucket))
    marked = rows.withColumn(bucket, bucket_of(column))
    return (marked.join(used, bucket, "left_anti").select(rows.columns),
            marked.join(used, bucket, "left_semi").select(rows.columns))
