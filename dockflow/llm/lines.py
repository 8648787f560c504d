"""Removal of lines that many documents share, with an index kept as levelled runs.

The index holds the hash of every line seen so far in sorted runs. A batch of
documents is merge-anti-joined with each run in turn: what is left are new
lines, which become a run of their own, while lines that came back only add to
their counts. When a level has ``fanout`` runs they are compacted into one run
of the next level, so a batch meets few runs however long the index has grown.
All runs are bucketed alike by the hash and sorted within the buckets; a batch is
shuffled once, and the runs are neither shuffled nor sorted again.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case. Keys are compared by a 128-bit hash. A null text is one empty line.
Ids may be of any type that can be ordered and written as text.
Rows that share an id are one document; rows without an id are one document
that holds a line only if no other does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.materialize import materialize
from dockflow.operators.workers import ship_package
from dockflow.session import new_run_dir

WHITE = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """The hash of the line's key; None if the key is too short to count."""
    key = line.strip(WHITE)
    if len(key) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower())


@contextmanager
def sorted_runs(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark relies on the order in which bucketed tables were written."""
    name = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class LineRuns:
    """The hashes of all lines added so far, with how many documents have each and the last of them."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.returned: list[DataFrame] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "key").write.format("parquet")
         .bucketBy(self.buckets, "key").sortBy("key")
         .option("path", new_run_dir(self.spark, "line_runs")).saveAsTable(name))
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(t) for level in self.levels for t in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (key, doc_id) rows of documents not added before."""
        batch = materialize(lines.groupBy("key").agg(
            F.count("*").alias("docs"), F.max("doc_id").alias("last")), "line_batch")
        new = reduce(lambda left, run: left.join(run.hint("merge"), "key", "left_anti"),
                     self.runs(), batch)
        back = [batch.join(run.hint("merge"), "key", "left_semi") for run in self.runs()]
        if back:
            self.returned.append(materialize(reduce(DataFrame.unionByName, back), "line_counts"))
        self.levels[0].append(self._write(new))
        self._compact()

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) < self.fanout:
                return
            merged = self._write(reduce(DataFrame.unionByName, map(self.spark.table, level)))
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")
            self.levels[i] = []
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(merged)
            return self._compact()

    def close(self) -> None:
        """Take the runs' names out of the session's catalogue; their files stay."""
        for name in (t for level in self.levels for t in level):
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]

    def frequent(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the largest id that has them."""
        return (reduce(DataFrame.unionByName, self.runs() + self.returned).groupBy("key")
                .agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
                .filter(F.col("docs") >= min_docs))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """doc_id, text without the shared lines, n_lines and n_dropped of every row.

    A line whose key has at least ``min_chars`` characters and is found in at
    least ``min_docs`` documents stays only in the largest id that has it.
    ``batches`` is how many batches the documents are added to the index in.
    """
    ship_package()
    spark = docs.sparkSession

    def keys(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [{line_key(x, min_chars) for x in (t or "").split("\n")} - {None}
                     for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"].repeat([len(f) for f in found]),
                                "key": [k for f in found for k in f]})

    # Ids travel as texts, because pandas would round large numbers beside a null.
    kind = docs.schema[doc_id].dataType
    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    lines = rows.mapInPandas(keys, "doc_id string, key binary").withColumn(
        "doc_id", F.col("doc_id").cast(kind)).withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches)))
    path = new_run_dir(spark, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)

    index = LineRuns(spark)
    with sorted_runs(spark), closing(index):
        for i in range(batches):
            index.add(lines.filter(F.col("batch") == i).select("key", "doc_id").distinct())
        frequent = materialize(index.frequent(min_docs), "frequent_lines")
    dropped = (lines.join(frequent, "key").filter(~F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy("doc_id").agg(F.collect_set("key").alias("drop")))
    dropped = materialize(dropped.select(F.col("doc_id").cast("string").alias("of"), "drop"), "dropped_lines")

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for one, drop in zip(part["text"], part["drop"]):
                had = (one or "").split("\n")
                gone = set(drop) if drop is not None else ()
                left = [x for x in had if line_key(x, min_chars) not in gone] if gone else had
                out.append(("\n".join(left), len(had), len(had) - len(left)))
            yield pd.concat([part[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])], axis=1)

    return (rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text", "drop")
            .mapInPandas(cut, "doc_id string, text string, n_lines long, n_dropped long")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has and loses, and a digest of what stays."""
    return drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
