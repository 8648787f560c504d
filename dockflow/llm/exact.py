"""Exact duplicates, found by progressive refinement.

Two texts are equal when they are identical once all ASCII white space is
deleted. Rows are first grouped by the length of that bare text and a hash of
its first characters, both from one scan. Only texts whose group has several
rows are hashed as a whole in a second scan; their groups are the duplicates.
Counting happens before each shuffle, so a text with very many copies costs one
row per task.

Null texts count as empty and equal each other. Of equal texts, the row with the
longest original text stays, then the one with the smallest id; a row without an
id comes last. Rows that repeat an id stay apart unless their texts are equal. An empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.common import (bucket_of, passing_buckets, read_table, split_by_key, text_of,
                                 unused_name)
from dockflow.operators.materialize import materialize


def bare_text(text: str = "text") -> Column:
    """The text without white space; plain replacements take two thirds of a pattern's time."""
    bare = text_of(text)
    for char in " \n\t\x0b\x0c\r":
        bare = F.replace(bare, F.lit(char), F.lit(""))
    return bare


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                prefix: int = 256, hash_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """Texts that occur more than once, and the rows that hold them.

    Returns ``(groups, members)``: ``groups`` has text_sha256, keep_id and
    group_size, one row per repeated text; ``members`` has doc_id and
    text_sha256 of every row that passed the length and prefix step. With
    ``hash_all`` it has every other row too, for callers that need all hashes;
    ``passed`` tells them apart.
    """
    bare = docs.select(F.col(doc_id).alias("doc_id"), F.length(text_of(text)).alias("chars"),
                       bare_text(text).alias("bare"))
    shape = bare.select("doc_id", "chars", "bare", F.length("bare").alias("size"),
                        F.xxhash64(F.substring("bare", 1, prefix)).alias("head"))
    shared = shape.groupBy("size", "head").count().filter("count > 1")
    members = materialize(
        shape.withColumn("bucket", bucket_of("size", "head"))
        .join(passing_buckets(shared, "size", "head").withColumn("passed", F.lit(True)), "bucket",
              "left" if hash_all else "inner")
        .select("doc_id", "chars", F.sha2("bare", 256).alias("text_sha256"),
                F.coalesce("passed", F.lit(False)).alias("passed")), "copy_members")
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = (members.filter("passed").groupBy("text_sha256")
              .agg(first.getField("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    return materialize(groups, "copy_groups"), members.select("doc_id", "text_sha256", "passed")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    groups, members = copy_groups(docs, doc_id, text)
    key, place = unused_name(docs, "row_key"), unused_name(docs, "row_place")
    rows = (members.join(groups, "text_sha256")
            .groupBy("doc_id", F.concat_ws(":", "doc_id", "text_sha256").alias(key))
            .agg(F.first(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("stays"),
                 F.count("*").alias("n")))
    # Of rows that share the text and the id to keep, the longest stays.
    rows = materialize(rows.filter("not stays or n > 1"), "copy_rows")
    sure, doubtful = split_by_key(docs, rows, doc_id)
    keyed = doubtful.withColumn(key, F.concat_ws(":", F.col(doc_id), F.sha2(bare_text(text), 256)))
    once = keyed.join(rows, key, "left_anti")
    longest = Window.partitionBy(key).orderBy(F.length(text).desc(), F.col(text))
    again = (keyed.join(rows.filter("stays"), key, "left_semi")
             .withColumn(place, F.row_number().over(longest)).filter(F.col(place) == 1).drop(place))
    return sure.unionByName(once.unionByName(again).select(docs.columns))


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays for its text, and the number of equal texts."""
    groups, hashed = copy_groups(read_table(spark, data_dir, "documents"), hash_all=True)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (hashed.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
