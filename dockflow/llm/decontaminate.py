"""Benchmark passages inside documents, by Wu-Manber search over words.

Texts are lower-cased (A-Z) and cut into words of digits, letters and all
characters beyond ASCII. The patterns are windows of 13 consecutive words of the
benchmark items; an item with fewer words is one window. For patterns of one
length, a table of word pairs says how far the search may jump ahead when it
meets a pair; only at pairs that end a pattern does a table keyed by the last
words select patterns to compare. Most words are never looked at.

The benchmark is broadcast in blocks of bounded size, and every block is held
against all documents. A null text has no words. An item without an id counts
under the empty id, and items that share an id count as one. Repeated documents have
equal results; an empty table of documents or items has none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, text_of
from dockflow.operators.workers import ship_package

#: Bytes that aren't part of words become spaces, A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
              for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WuManber:
    """Finds patterns of ``length`` words each."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block, self.suffix = length, min(2, length), min(4, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.jump), length - end)
            self.buckets[words[-self.suffix:]].append((list(words), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, stop, items) of each occurrence."""
        end, n, block, shift, jump = self.length, len(words), self.block, self.shift, self.jump
        while end <= n:
            skip = shift.get(tuple(words[end - block:end]), jump)
            if skip:
                end += skip
                continue
            start = end - self.length
            for pattern, items in self.buckets.get(tuple(words[end - self.suffix:end]), ()):
                if words[start:end] == pattern:
                    yield start, end, items
            end += 1


def matchers(items: list[tuple[str, str]], window: int) -> list[WuManber]:
    """One matcher for each length of pattern."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(words_of(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            patterns[size][words[i:i + size]].add(item)
    return [WuManber(size, found) for size, found in sorted(patterns.items())]


def overlap(words: list[bytes], search: list[WuManber]) -> tuple[list[tuple[int, int]], set[str]]:
    """Where patterns occur, as (start, stop), and the items they belong to."""
    spans, items = [], set()
    for matcher in search:
        for start, stop, found in matcher.find(words):
            spans.append((start, stop))
            items |= found
    return spans, items


def covered(spans: list[tuple[int, int]]) -> int:
    """How many words lie inside at least one span."""
    total = reached = 0
    for start, stop in sorted(spans):
        total += max(0, stop - max(start, reached))
        reached = max(reached, stop)
    return total


def benchmark_overlap(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = 13, block_mb: int = 16) -> Callable[[Column], Column]:
    """A function that maps a text column to a struct of n_words, n_hit and items.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` has
    the ids of the items found, sorted as strings.
    """
    ship_package()
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                            text_of(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // (block_mb << 20)
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast([tuple(r) for r in rows.filter(
        F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i).collect()]) for i in range(count)]

    @F.pandas_udf("n_words long, n_hit long, items array<string>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ready: tuple = (-1, [])
        for part in parts:
            words = [words_of(t) for t in part]
            spans: list[list] = [[] for _ in words]
            items: list[set] = [set() for _ in words]
            for i, block in enumerate(blocks):
                if ready[0] != i:
                    ready = (i, matchers(block.value, window))
                for k, own in enumerate(words):
                    found, names = overlap(own, ready[1])
                    spans[k] += found
                    items[k] |= names
            yield pd.DataFrame({"n_words": [len(w) for w in words],
                                "n_hit": [covered(s) for s in spans],
                                "items": [sorted(x) for x in items]})
    return find


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it comes from benchmark items, and from which."""
    find = benchmark_overlap(read_table(spark, data_dir, "benchmark"))
    found = read_table(spark, data_dir, "documents").select("doc_id", find(F.col("text")).alias("f"))
    return found.select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("f.n_hit"), F.col("f.n_words")).alias("contaminated"))
