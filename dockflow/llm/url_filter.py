"""Lists of hosts and paths applied to web addresses by Bloom filter cascades.

An entry, such as ``example.net/en/``, fits its host and all subdomains where the
path starts with the entry's path. To look one up, an address is taken apart into
all entries that would fit it, its keys, and each is tested for membership.

A Bloom filter answers that without a join but has false positives. Here the
keys of all addresses are known beforehand, so these can be listed: a second
filter holds them, a third one the entries that the second takes for false
positives, and so on until a filter makes no mistake. For any key of the corpus
the first filter that lacks it gives the right answer. Filters grow with the list,
not with the corpus; a list beyond ``max_entries`` is applied in parts of that size.

A null address, or one without ``://``, has an empty host and an empty path and
fits no entry. Each row is judged by itself, so ids may be null or repeated.
Without rows or entries the result is empty, or nothing fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.materialize import materialize
from dockflow.operators.workers import ship_package

#: Entries as (host, path), by what they say about an address.
RULES = {
    "block": [("net", "/"), ("example.com", "/de/")],
    "allow": [("example.net", "/en/"), ("org", "/fr/")],
}
#: A host with one of these words between dots and hyphens is unwanted unless a rule says otherwise.
UNWANTED_WORDS = ("adult", "ads", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "viagra", "xxx")
#: Bits of a filter that are stored together.
CHUNK = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def keys_of(host: str, path: str, longest: tuple[int, int]) -> list[str]:
    """All entries that would fit an address, the longest first.

    Entries have no host or path beyond the ``longest``, so longer ones needn't be tried.
    """
    if not host:
        return []
    tail = host[-longest[0] - 1:]
    hosts = [tail[i + 1:] for i, c in enumerate(tail) if c == "."]
    if len(host) <= longest[0]:
        hosts.append(host)
    paths = [path[:i + 1] for i, c in enumerate(path[:longest[1]]) if c == "/"]
    return sorted((h + p for h in hosts if h for p in ("", *paths)), key=len, reverse=True)


def _digests(keys: Iterable[str]) -> np.ndarray:
    """Two 64-bit numbers for each key."""
    joined = b"".join(xxhash.xxh3_128_digest(k.encode("utf-8", "surrogatepass")) for k in keys)
    return np.frombuffer(joined, "<u8").reshape(-1, 2)


class Filter:
    """A Bloom filter; ``level`` makes its hashes differ from those of other filters."""

    def __init__(self, entries: int, false_positives: float, level: int):
        self.size = max(64, math.ceil(-entries * math.log(false_positives) / math.log(2) ** 2))
        self.hashes = max(1, round(-math.log2(false_positives)))
        self.level = level
        self.bits: Broadcast[np.ndarray] | None = None

    def places(self, digests: np.ndarray) -> np.ndarray:
        """The bits of each key."""
        start = digests[:, 0] + np.uint64((2 * self.level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        start = (start ^ (start >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        start ^= start >> np.uint64(29)
        step = digests[:, 1] | np.uint64(1)
        return (start[:, None] + step[:, None] * np.arange(self.hashes, dtype="u8")) % np.uint64(self.size)

    def has(self, digests: np.ndarray) -> np.ndarray:
        at = self.places(digests)
        return ((self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1")) & 1).all(axis=1)

    def fill(self, keys: DataFrame) -> Filter:
        """Add the column ``key``; tasks set the bits, the driver only puts the chunks together."""
        def spread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                at = np.unique(self.places(_digests(part["key"])))
                yield pd.DataFrame({"chunk": at // CHUNK, "at": at % CHUNK}).groupby("chunk")["at"].agg(
                    lambda x: x.to_numpy("<u4").tobytes()).reset_index()

        def gather(chunk: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(CHUNK, "u1")
            for at in chunk["at"]:
                bits[np.frombuffer(at, "<u4")] = 1
            return pd.DataFrame({"chunk": chunk["chunk"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        chunks = keys.select("key").mapInPandas(spread, "chunk long, at binary").groupBy("chunk").applyInPandas(
            gather, "chunk long, bits binary").collect()
        held = np.zeros(math.ceil(self.size / CHUNK) * CHUNK // 8, "u1")
        for chunk, bits in chunks:
            held[chunk * CHUNK // 8:(chunk + 1) * CHUNK // 8] = np.frombuffer(bits, "u1")
        self.bits = keys.sparkSession.sparkContext.broadcast(held)
        return self


def listed(cascade: list[Filter], digests: np.ndarray) -> np.ndarray:
    """Whether keys of the corpus are in the list that the cascade was built for."""
    answer = np.full(len(digests), len(cascade) % 2 == 1)
    open_ = np.arange(len(digests))
    for level, own in enumerate(cascade):
        has = own.has(digests[open_])
        answer[open_[~has]] = level % 2 == 1
        open_ = open_[has]
    return answer


def _passing(keys: DataFrame, own: Filter) -> DataFrame:
    def test(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[own.has(_digests(part["key"]))]
    return keys.mapInPandas(test, "key string")


def build_cascade(entries: DataFrame, keys: DataFrame, false_positives: float = 1 / 1024) -> list[Filter]:
    """Filters that tell, for each ``key`` of ``keys``, whether it is in ``entries``.

    The keys may repeat; only those that pass the first filter are shuffled.
    """
    ship_package()
    inside = materialize(entries.select("key").distinct(), "listed_keys")
    cascade = [Filter(inside.count(), false_positives, 0).fill(inside)]
    wrong = materialize(_passing(keys.select("key"), cascade[0]).distinct().join(inside, "key", "left_anti"),
                        "false_positives")
    while n := wrong.count():
        cascade.append(Filter(n, 0.5, len(cascade)).fill(wrong))
        inside, wrong = wrong, materialize(_passing(inside, cascade[-1]), "false_positives")
    return cascade


def longest_entry(rows: DataFrame, entries: DataFrame, name: str, host: str = "host", path: str = "path",
                  max_entries: int = 50_000_000) -> DataFrame:
    """``rows`` with the longest of ``entries`` that fits each address in the column ``name``, else null.

    ``entries`` has the columns host, in lower case, and path, empty or from slash to slash.
    """
    ship_package()
    good = F.col("path").rlike("^(/|/.*/)?$") & (F.col("host") != "")
    entries = materialize(entries.select("host", "path", good.alias("good"), F.concat("host", "path").alias("key")),
                          "url_entries")
    n, bad, *longest = entries.agg(F.count("*"), F.count(F.when(F.col("good"), None).otherwise(1)),
                                   F.max(F.length("host")), F.max(F.length("path"))).first()
    if bad:
        raise ValueError(f"{bad} entries have no host, or a path that doesn't go from slash to slash")
    if not n:
        return rows.withColumn(name, F.lit(None).cast("string"))

    def explode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"key": [k for h, p in zip(part["host"], part["path"])
                                        for k in keys_of(h, p, longest)]}, dtype="object")

    keys = rows.select(F.col(host).alias("host"), F.col(path).alias("path")).mapInPandas(explode, "key string")
    parts = math.ceil(n / max_entries)
    for i in range(parts):
        own = entries.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == i)
        found = _longest_column(build_cascade(own, keys), longest, F.col(host), F.col(path))
        if i:
            found = F.when(F.length(found) > F.coalesce(F.length(name), F.lit(0)), found).otherwise(F.col(name))
        rows = rows.withColumn(name, found)
        if parts > 1:  # so that no task holds the filters of two parts
            rows = materialize(rows, "url_part")
    return rows


def _longest_column(cascade: list[Filter], longest: tuple[int, int], host: Column, path: Column) -> Column:
    @F.pandas_udf("string")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        keys = [keys_of(h, p, longest) for h, p in zip(hosts, paths)]
        hits = iter(listed(cascade, _digests(k for own in keys for k in own)).tolist())
        found = [[k for k in own if next(hits)] for own in keys]
        return pd.Series([own[0] if own else None for own in found], dtype="object")
    return find(host, path)


def unwanted_hosts(hosts: DataFrame, words: Iterable[str] = UNWANTED_WORDS) -> DataFrame:
    """The distinct hosts with an unwanted word, as entries."""
    pattern = rf"(^|[.-])({'|'.join(words)})($|[.-])"
    return hosts.select("host").filter(F.rlike("host", F.lit(pattern))).distinct().withColumn("path", F.lit(""))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its address, else by its host."""
    host, path = host_and_path(F.col("url"))
    rows = read_table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    unwanted = unwanted_hosts(rows)
    for verdict, entries in RULES.items():
        rows = longest_entry(rows, spark.createDataFrame(entries, "host string, path string"), verdict)
    rows = longest_entry(rows, unwanted, "unwanted")
    blocks = F.coalesce(F.length("block"), F.lit(0)) > F.coalesce(F.length("allow"), F.lit(0))
    rule = F.when(blocks, F.col("block")).otherwise(F.col("allow"))
    blocked = F.when(rule.isNull(), F.col("unwanted").isNotNull()).otherwise(blocks)
    return rows.select("page_id", "host", "path", rule.alias("rule"),
                       F.when(blocked, "block").otherwise("allow").alias("verdict"))
