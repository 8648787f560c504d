"""Near duplicates by SimHash fingerprints, linked by multi-index hashing.

A fingerprint has a bit set if it is set in more than half of the 64-bit hashes
of the text's word shingles. Two texts are near duplicates when their
fingerprints differ in at most 4 bits.

To find such pairs without comparing all, the 64 bits are cut into three
segments. Of two fingerprints that differ in at most 4 bits, one segment differs
in at most 1, 1 and 0 bits respectively (else there were 2 + 2 + 1 differences).
So each fingerprint is filed under its three segments and visits all values one
bit away in the first two; what meets in a bucket is compared over all 64 bits.

Only distinct fingerprints take part, so exact copies cost nothing. Of the
matches in a bucket only a spanning forest is kept, never all pairs, and a bucket
beyond ``block`` rows is cut into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, split_by_key, text_of, unused_name
from dockflow.operators.components import component_roots
from dockflow.operators.materialize import materialize
from dockflow.operators.workers import ship_package

#: (first bit, number of bits, bits that may differ) of each segment.
SEGMENTS = ((0, 22, 1), (22, 21, 1), (43, 21, 0))
#: Greatest distance that SEGMENTS are sure to find.
MAX_BITS = sum(radius + 1 for _, _, radius in SEGMENTS) - 1


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = list(accumulate(len(w) + 1 for w in words))
    ends = stops[shingle - 1:] or stops[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip([0, *stops], ends)], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    ship_package()

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([fingerprint(t, shingle) for t in part], dtype="int64")
    return of(text)


def _buckets() -> Column:
    """(bucket, filed) of each bucket that a fingerprint is filed under or visits."""
    keys = []
    for i, (first, width, radius) in enumerate(SEGMENTS):
        own = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        flips = [0, *(1 << b for b in range(width))] if radius else [0]
        keys += [F.struct((own.bitwiseXOR(F.lit(f).cast("long")) + F.lit(i << 32)).alias("bucket"),
                          F.lit(not f).alias("filed")) for f in flips]
    return F.array(*keys)


def _forest(filed: np.ndarray, visitors: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints that matches with filed ones connect.

    Two visitors of a bucket needn't meet: where their segments are near enough, one
    of them visits the other at home.
    """
    left = {True: filed, False: visitors}
    while len(left[True]):
        ahead, left[True] = [(left[True][0], True)], left[True][1:]
        while ahead:
            one, at_home = ahead.pop()
            for kind in (True, False) if at_home else (True,):
                near = np.bitwise_count(left[kind] ^ one) <= max_bits
                if near.any():
                    found = left[kind][near]
                    left[kind] = left[kind][~near]
                    ahead.extend((x, kind) for x in found)
                    yield from ((int(one), int(x)) for x in found)


def _links(parts: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each run of equal buckets; the rows come sorted by bucket."""
    def of(keys: np.ndarray, prints: np.ndarray, filed: np.ndarray) -> Iterator[tuple[int, int]]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pair = starts[sizes == 2]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
        yield from zip(prints[pair].tolist(), prints[pair + 1].tolist())
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own, home = prints[start:start + size], filed[start:start + size]
            yield from _forest(own[home], own[~home], max_bits)

    held: list[tuple[np.ndarray, ...]] = []  # the last bucket so far, which may go on
    for part in parts:
        rows = part["bucket"].to_numpy(), part["fingerprint"].to_numpy().view("u8"), part["filed"].to_numpy(dtype=bool)
        keys = rows[0]
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[0][0][0] != keys[0]):
            ready = [np.concatenate(x) for x in zip(*held, [column[:cut] for column in rows])]
            held = []
            yield _frame(of(*ready))
        elif cut:
            yield _frame(of(*(column[:cut] for column in rows)))
        held.append(tuple(column[cut:] for column in rows))
    if held:
        yield _frame(of(*(np.concatenate(x) for x in zip(*held))))


def _frame(links: Iterator[tuple[int, int]]) -> pd.DataFrame:
    found = np.array(list(links), "u8").reshape(-1, 2).view("i8")
    return pd.DataFrame(found, columns=["a", "b"])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = 1 << 17) -> DataFrame:
    """Links a, b between distinct values of ``fingerprint`` that connect all near duplicates."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    ship_package()
    filed = prints.select("fingerprint", F.inline(_buckets()))
    # At most one row for every `block` rows of the input, so small enough to broadcast.
    large = (filed.groupBy("bucket").count().filter(F.col("count") > block)
             .select("bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
        lambda i: F.least(own, i) * F.col("blocks") + F.greatest(own, i)))
    met = (filed.join(F.broadcast(large), "bucket", "left")
           .select("bucket", "fingerprint", "filed", F.explode(meets).alias("meets"))
           .select(F.xxhash64("bucket", "meets").alias("bucket"), "fingerprint", "filed"))
    return (met.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(lambda parts: _links(parts, max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row.

    A component holds all rows that links connect; its id is the smallest doc_id
    in it. Null and empty texts have fingerprint 0, linked like any other. Rows
    without an id take part, but never name a component unless none has an id.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                   fingerprint_column(F.col(text), shingle).alias("fingerprint")),
                       "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                         "distinct_fingerprints")
    roots = component_roots(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = materialize(prints.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "placed_prints")
    least = materialize(placed.groupBy("root").agg(F.min("first").alias("component_id")),
                        "component_ids")
    named = materialize(placed.join(least, "root").select("fingerprint", "component_id"),
                        "named_prints")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id.

    Rows are told apart by id and text, so a row stays if only its id is that of a
    near duplicate. Rows without an id come last; repeated rows count as one.
    """
    key = unused_name(docs, "row_key")
    row = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.xxhash64(text_of(text)).alias("text"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), F.col(text).alias("text")), "row", "text", shingle, max_bits)
    rows = groups.groupBy(F.col("doc_id").alias(key)).agg(
        F.first(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("n"))
    rows = materialize(rows.filter("NOT stays OR n > 1"), "near_duplicates")
    sure, doubtful = split_by_key(docs, rows.select(F.col(key)["id"].alias("id")), doc_id, "id")
    keyed = doubtful.withColumn(key, row)
    again = keyed.join(rows.filter("stays"), key, "left_semi").dropDuplicates([key])
    return sure.unionByName(keyed.join(rows, key, "left_anti").unionByName(again).select(docs.columns))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and the smallest id among its near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
