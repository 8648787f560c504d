"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: each node hands its larger
neighbours to the smallest node it knows ("large star"), then its smaller ones
("small star"). The number of rounds grows with the logarithm of the longest
path, the links never outgrow the input, and each round is written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.materialize import materialize


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (a, b) with a > b, each a hung below the smallest neighbour seen from one node."""
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        ways = ways.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = materialize(ways.groupBy("node").agg(F.least("node", F.min("other")).alias("b")),
                        "component_least")
    hung = ways.join(least, "node")
    if both_ways:
        hung = hung.filter("other > node").select(F.col("other").alias("a"), "b")
    else:
        hung = hung.select(F.col("other").alias("a"), "b").unionByName(
            least.select(F.col("node").alias("a"), "b"))
    return hung.filter("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has two columns a and b of the same orderable type.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").distinct(), "component_links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        links = materialize(_star(materialize(_star(links, True), "component_links"), False),
                            "component_links")
