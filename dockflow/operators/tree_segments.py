"""A fitted decision tree as segments: rule path, rows and class mix per node.

The node table comes from the saved model (its ``data`` folder holds one row
per node: id, children, split feature and threshold) and is small. Each
training row is then routed through the tree with one CASE expression per
depth level, giving the node it reaches at every depth; exploding those ids and
counting by (node, label) gives each node's rows and class counts. The counts
are therefore exactly the result of applying each node's rule to the training
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.models import CLASSES


def load_nodes(spark: SparkSession, model_path: str) -> dict[int, dict]:
    """Node id -> {left, right, feature, threshold} from a saved tree model."""
    rows = spark.read.parquet(f"{model_path}/data").select(
        "id", "leftChild", "rightChild", "split.featureIndex", "split.leftCategoriesOrThreshold").collect()
    nodes = {}
    for r in rows:
        leaf = r["leftChild"] < 0
        nodes[r["id"]] = {"left": None if leaf else r["leftChild"],
                          "right": None if leaf else r["rightChild"],
                          "feature": None if leaf else r["featureIndex"],
                          "threshold": None if leaf else float(r["leftCategoriesOrThreshold"][0])}
    return nodes


def node_table(nodes: dict[int, dict], feature_names: Sequence[str], max_depth: int) -> list[tuple]:
    """(node_id, parent_id, depth, rule, conditions) for nodes down to ``max_depth``, root 0.

    ``conditions`` lists (feature index, threshold, goes_left) from the root.
    """
    out = []
    stack = [(0, None, 0, [])]
    while stack:
        nid, parent, depth, conds = stack.pop()
        rule = " AND ".join(f"{feature_names[f]} {'<=' if left else '>'} {thr!r}"
                            for f, thr, left in conds)
        out.append((nid, parent, depth, rule or "TRUE", conds))
        n = nodes[nid]
        if n["left"] is not None and depth < max_depth:
            f, thr = n["feature"], n["threshold"]
            stack.append((n["right"], nid, depth + 1, conds + [(f, thr, False)]))
            stack.append((n["left"], nid, depth + 1, conds + [(f, thr, True)]))
    return out


def route(table: list[tuple], feature_cols: Sequence[str], max_depth: int) -> list[Column]:
    """Per depth, the node a row reaches (NULL past a leaf).

    Each level is one flat CASE over that level's nodes, each branch being
    the node's rule, so the expression grows linearly with the tree.
    """
    levels = []
    for d in range(max_depth + 1):
        expr = None
        for nid, _, depth, _, conds in table:
            if depth != d:
                continue
            cond = F.lit(True)
            for f, thr, left in conds:
                cond = cond & ((F.col(feature_cols[f]) <= F.lit(thr)) if left
                               else (F.col(feature_cols[f]) > F.lit(thr)))
            expr = F.when(cond, F.lit(nid)) if expr is None else expr.when(cond, F.lit(nid))
        levels.append(expr if expr is not None else F.lit(None).cast("int"))
    return levels


def segments(spark: SparkSession, train: DataFrame, nodes: dict[int, dict],
             feature_cols: Sequence[str], max_depth: int = 6, label: str = "label") -> DataFrame:
    """(node_id, parent_id, depth, rule, rows, n_minus1, n_0, n_1) down to ``max_depth``."""
    table = node_table(nodes, feature_cols, max_depth)
    levels = route(table, feature_cols, max_depth)
    routed = train.select(F.col(label).alias("__label"),
                          F.explode(F.array(*[lv.cast("int") for lv in levels])).alias("node_id"))
    counts = (routed.where(F.col("node_id").isNotNull()).groupBy("node_id").agg(
        F.count("*").alias("rows"),
        *[F.count(F.when(F.col("__label") == c, 1)).alias(n)
          for c, n in zip(CLASSES, ("n_minus1", "n_0", "n_1"))]))
    schema = T.StructType([T.StructField("node_id", T.IntegerType()),
                           T.StructField("parent_id", T.IntegerType()),
                           T.StructField("depth", T.IntegerType()),
                           T.StructField("rule", T.StringType())])
    nodes_df = spark.createDataFrame([t[:4] for t in table], schema)
    return (nodes_df.join(counts, "node_id", "left").select(
        "node_id", "parent_id", "depth", "rule",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "n_minus1", "n_0", "n_1")]))
