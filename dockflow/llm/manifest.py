"""A dataset manifest: a hash tree over all rows, with a proof for every row.

Each row is a leaf. The leaves of a group (for example a source) form a tree in
the order of their ids: ``FANOUT`` consecutive nodes become one, until one is
left, the group's root. The groups' roots form another such tree, whose root
stands for the whole dataset. A row's proof holds the siblings on its way to that
root, so anybody with the row, its proof and the root can tell whether the row
was changed, without the other rows.

The trees are built by a butterfly exchange. The leaves are cut into aligned
blocks, each hashed to one node. Then, round by round, the blocks of ``FANOUT``
neighbouring subtrees swap the subtrees' roots: a block meets one block of each
other subtree, and all of them hash the common ancestor for themselves. After the
last round each block knows all siblings above it, and nothing has to travel down
again. Where the last subtree has fewer blocks than its neighbours, its last block
stands in for those it lacks.

Null values are leaves like any other and differ from empty texts. Rows without an
id come first in their group, rows without a group form one; rows with the same id
are ordered by their hash. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.materialize import materialize
from dockflow.operators.ordering import global_rank
from dockflow.operators.workers import ship_package

FANOUT = 3
#: Levels of the tree within one block: 729 leaves are hashed in one go.
BLOCK_LEVELS = 6
PROOF = "array<struct<before: string, after: string>>"
Step = tuple[str, str]


def row_hash(*values: Column) -> Column:
    """The hash of a row: each value as its size in bytes, a colon and its text; a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def climb(nodes: list[str], levels: int | None) -> tuple[str, list[list[Step]]]:
    """The root of some leaves, and for each leaf the siblings before and after it on every level.

    Without ``levels``, as many as it takes to have one node left.
    """
    steps: list[list[Step]] = [[] for _ in nodes]
    width = 1  # leaves below one node
    while len(nodes) > 1 if levels is None else width < FANOUT ** levels:
        runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        around = [("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))]
        for i, own in enumerate(steps):
            own.append(around[i // width])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        width *= FANOUT
    return nodes[0], steps


def _levels(block: int, size: int) -> int | None:
    """A first block that isn't full is a whole tree; all others reach the same height."""
    return None if block == 0 and size < FANOUT ** BLOCK_LEVELS else BLOCK_LEVELS


def _blocks(parts: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple[int, int], list[tuple]]]:
    """The rows of each block; they come sorted by tree, block and place."""
    rows = (row for part in parts for row in zip(*(part[c] for c in part.columns)))
    for key, own in groupby(rows, key=lambda row: row[:2]):
        yield key, list(own)


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    while held := list(islice(rows, size)):
        yield pd.DataFrame(held, columns=columns)


def _block_roots(leaves: DataFrame) -> DataFrame:
    """tree, block and node, the block's root, for leaves with tree, block, place and leaf."""
    def roots(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((*key, climb([r[2] for r in rows], _levels(key[1], len(rows)))[0])
                 for key, rows in _blocks(parts))
        yield from _frames(found, ["tree", "block", "node"])

    return (leaves.select("tree", "block", "leaf", "place").repartition("tree", "block")
            .sortWithinPartitions("tree", "block", "place")
            .mapInPandas(roots, "tree long, block long, node string"))


def _exchange(state: DataFrame, span: int) -> DataFrame:
    """One round: blocks at the same place of neighbouring subtrees of ``span`` blocks swap roots."""
    grows = F.col("size") > span
    own = F.col("block") % span
    lanes = F.when(grows & (F.col("block") == F.col("size") - 1), F.sequence(own, F.lit(span - 1).cast("long")))
    child = F.floor(F.col("block") / span)
    sent = state.withColumn("lane", F.explode(F.coalesce(lanes, F.array(own)))).withColumn(
        "proof", F.when(F.col("lane") == own, F.col("proof")))
    met = sent.groupBy("tree", "size", F.floor(child / FANOUT).alias("parent"), "lane").agg(F.sort_array(
        F.collect_list(F.struct(child.alias("child"), "node", "block", "proof"))).alias("met"))
    one = met.select("tree", "size", "met", F.explode("met").alias("one")).filter("one.proof IS NOT NULL")

    def nodes(keep) -> Column:
        return F.array_join(F.transform(F.filter("met", keep), lambda m: m["node"]), "")

    step = F.struct(nodes(lambda m: m["child"] < F.col("one.child")).alias("before"),
                    nodes(lambda m: m["child"] > F.col("one.child")).alias("after"))
    return one.select(
        "tree", F.col("one.block").alias("block"), "size",
        F.when(grows, F.sha2(nodes(lambda m: F.lit(True)), 256)).otherwise(F.col("one.node")).alias("node"),
        F.when(grows, F.concat("one.proof", F.array(step))).otherwise(F.col("one.proof")).alias("proof"))


def _upper_proofs(blocks: DataFrame) -> DataFrame:
    """tree, block, node, now the root of the tree, and proof, the siblings above the block."""
    blocks = materialize(blocks, "manifest_blocks")
    sizes = blocks.groupBy("tree").agg(F.count("*").alias("size"))
    state = blocks.join(sizes, "tree").select("tree", "block", "size", "node", F.array().cast(PROOF).alias("proof"))
    most, span = sizes.agg(F.max("size")).first()[0] or 0, 1
    while span < most:
        state = materialize(_exchange(state, span), "manifest_round")
        span *= FANOUT
    return state.drop("size")


def _with_proofs(leaves: DataFrame, paths: DataFrame, kept: Sequence[str]) -> DataFrame:
    """``kept`` columns (texts), leaf, subroot, root and proof of every leaf.

    ``paths`` has tree, block, subroot, root and proof for each block; it goes
    ahead of the block's leaves, so each block is finished where it lies.
    """
    def join(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for (_, block), (path, *own) in _blocks(parts):
                subroot, root, above = path[4:7]
                above = [(s["before"], s["after"]) for s in above]
                for row, steps in zip(own, climb([r[3] for r in own], _levels(block, len(own)))[1]):
                    before, after = zip(*steps, *above) if steps or above else ((), ())
                    yield *row[7:], row[3], subroot, root, before, after
        yield from _frames(rows(), [*kept, "leaf", "subroot", "root", "before", "after"])

    texts = ", ".join(f"`{c}` string" for c in [*kept, "leaf", "subroot", "root"])
    leaves = leaves.select("tree", "block", "place", "leaf", *kept)
    ahead = paths.select("tree", "block", F.lit(-1).cast("long").alias("place"), "subroot", "root", "proof")
    rows = leaves.unionByName(ahead, allowMissingColumns=True).select(
        "tree", "block", "place", "leaf", "subroot", "root", "proof", *kept)
    return (rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInPandas(join, f"{texts}, before array<string>, after array<string>")
            .select(*kept, "leaf", "subroot", "root", F.arrays_zip("before", "after").alias("proof")))


def _placed(leaves: DataFrame, tree: Column, place: Column) -> DataFrame:
    return leaves.withColumn("tree", tree).withColumn("place", place).withColumn(
        "block", F.floor(F.col("place") / FANOUT ** BLOCK_LEVELS))


def row_proofs(rows: DataFrame, leaf: Column, group: str, order: str, keep: dict[str, Column] | None = None,
               ) -> DataFrame:
    """row_id, leaf, subroot, root and proof of every row, and the text columns ``keep``.

    ``row_id`` is the value of the column ``order``. ``leaf`` is the hash of a row, ``subroot`` the root of its ``group``. ``proof`` has
    for each level the siblings before and after the row's own branch, see :func:`folded`.
    """
    ship_package()
    kept = {"row_id": F.col(order).cast("string")} | (keep or {})
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("leaf"),
                         *(c.alias(n) for n, c in kept.items()))
    ranked = global_rank(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.col("leaf")],
                         "rank", start=0)
    first = materialize(ranked.groupBy(F.col("group").alias("of")).agg(F.min("rank").alias("first")),
                        "manifest_groups")
    leaves = _placed(ranked.join(first, F.col("group").eqNullSafe(F.col("of"))), F.col("first"),
                     F.col("rank") - F.col("first"))
    upper = _upper_proofs(_block_roots(leaves))

    # The trees are numbered in the order of their groups, so their roots are leaves in that order.
    tops = upper.filter("block = 0").select(F.col("tree").alias("group"), F.col("node").alias("leaf"))
    tops = _placed(global_rank(tops, [F.col("group")], "rank", start=0), F.lit(0).cast("long"), F.col("rank"))
    tops = tops.withColumn("group", F.col("group").cast("string"))
    top_paths = _upper_proofs(_block_roots(tops)).withColumn("subroot", F.col("node")).withColumnRenamed("node", "root")
    above = _with_proofs(tops, top_paths, ["group"]).select(
        F.col("group").cast("long").alias("tree"), "root", F.col("proof").alias("above"))
    paths = materialize(upper.join(above, "tree").select(
        "tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "above").alias("proof")),
        "manifest_paths")
    return _with_proofs(leaves, paths, list(kept)).withColumn("row_id", F.col("row_id").cast(rows.schema[order].dataType))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, tried on a copy of the table in which many texts lost their line ends."""
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = row_proofs(docs, row_hash(*map(F.col, columns)), "source", "doc_id",
                        {"seen": row_hash(*map(F.col, columns[:-1]), text)})
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select(F.col("row_id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded(F.col("seen"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
