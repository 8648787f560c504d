"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that returns the documents it
keeps, all columns included; the last returns where each piece of the rest lies
in the training sequences. Every stage is written to the shared checkpoint folder
and read again, so a lost executor never costs more than the stage at work.

Rows without an id can't be told apart and are never dropped as near duplicates.
An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, unused_name
from dockflow.llm.decontaminate import benchmark_overlap, is_contaminated
from dockflow.llm.exact import drop_copies
from dockflow.llm.packing import packed_documents
from dockflow.llm.simhash import drop_near_duplicates
from dockflow.llm.toxicity import fit_toxicity, toxicity_score
from dockflow.operators.materialize import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labels, doesn't reject."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(model, F.col("text")) < 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't owe a twentieth of their words to benchmark items."""
    find = benchmark_overlap(read_table(spark, sf_dir, "benchmark"))
    found = unused_name(docs, "overlap")
    return (docs.withColumn(found, find(F.col("text")))
            .filter(~is_contaminated(F.col(found)["n_hit"], F.col(found)["n_words"]))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
