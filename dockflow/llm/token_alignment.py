"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut the same bytes, A by byte-level BPE, B by SentencePiece. Where
tokens of both end at the same byte, the text falls into groups: the tokens of A and
of B with the same bytes. Tokens whose bytes overlap are linked. Which token of B
goes best with one of A is told by the number of documents in which they are linked.

Groups and links come from merging the two sorted lists of token ends. The merge
is cut into pieces of equal work by merge-path partitioning: a binary search along
each diagonal of the grid of A's and B's ends finds where the merge crosses it. So
pieces don't depend on each other, and it makes no difference whether they hold a
thousand short documents or a part of a long one. A group that goes across pieces
is put together again from the common ends, which are numbered through.

Counts over the corpus never gather a pair's documents: each task counts its pairs
first, in chunks of documents, and gets back only the totals of its own pairs.

Null and empty texts have no tokens, nor have those that a tokenizer changes, so that
its tokens don't add up to the text. Each row is a document, also where its id is null
or repeated. An empty table has an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.materialize import materialize
from dockflow.operators.workers import ship_package

#: How byte-level BPE cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: In texts of these characters all libraries agree on what a letter, a number or white space is.
COMMON = re.compile("[\t-\r -~\xa0-ɏ‐-‧€]*")
#: Token ids are below 2 to this power.
ID_BITS = 20
#: Byte-level BPE writes each byte as one visible character: itself, or one from 256 on.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` file; the strings of special tokens are plain text."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.encode_special_tokens = True
        model = json.loads(vocabulary)["model"]
        special = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        ranks = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self.bytes = [b""] * (1 + max(self.exact.get_vocab().values()))
        for token, i in ranks.items():
            self.bytes[i] = token
        # Where ids follow the order of the merges, they are ranks, and a faster library finds the same tokens.
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        in_order = [model["vocab"][m] for m in merged] == list(range(256, 256 + len(merged)))
        self.fast = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def __call__(self, text: str) -> list[int]:
        if self.fast and COMMON.fullmatch(text):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """SentencePiece, which puts a space before the text by itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i in range(self.model.get_piece_size()) for p in [self.model.id_to_piece(i)]]

    def __call__(self, text: str) -> list[int]:
        return self.model.encode(text)


def crossings(a: np.ndarray, b: np.ndarray, work: int) -> list[tuple[int, int]]:
    """Where the merge of ``a`` and ``b`` has taken 0, ``work``, 2 * ``work``, ... ends: how many of each.

    Equal ends are taken from ``a`` first.
    """
    total = len(a) + len(b)
    diagonal = np.r_[np.arange(0, total, work), total]
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (left := low < high).any():
        middle = (low + high) // 2
        ahead = np.zeros(len(diagonal), bool)
        ahead[left] = a[middle[left]] <= b[diagonal[left] - 1 - middle[left]]
        low, high = np.where(left & ahead, middle + 1, low), np.where(left & ~ahead, middle, high)
    return list(zip(low.tolist(), (diagonal - low).tolist()))


def merge_piece(a: np.ndarray, b: np.ndarray, start: tuple[int, int], stop: tuple[int, int],
                ) -> tuple[np.ndarray, np.ndarray]:
    """Links (token of A, token of B) and common ends (tokens of A, of B so far) of one piece of the merge."""
    own, other = a[start[0]:stop[0]], b[start[1]:stop[1]]
    order = np.argsort(np.concatenate([own, other]), kind="stable")
    ends = np.concatenate([own, other])[order]
    from_a = order < len(own)
    last = max(a[start[0] - 1] if start[0] else 0, b[start[1] - 1] if start[1] else 0)
    before = np.r_[last, ends[:-1]]
    i, j = start[0] + np.cumsum(from_a), start[1] + np.cumsum(~from_a)
    new, common = ends > before, ~from_a & (ends == before)
    return (np.stack([i - from_a, j - ~from_a], 1)[new], np.stack([i, j], 1)[common])


def overlaps(a: np.ndarray, b: np.ndarray, work: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """All links and common ends of two lists of token ends over the same bytes."""
    cuts = crossings(a, b, work)
    pieces = [merge_piece(a, b, *ends) for ends in zip(cuts, cuts[1:])]
    if not pieces:
        return np.zeros((0, 2), int), np.zeros((0, 2), int)
    links, common = map(np.concatenate, zip(*pieces))
    return links, common


class Aligner:
    """Both tokenizers and what is needed to write their groups."""

    def __init__(self, a_vocabulary: str, b_model: bytes):
        self.a, self.b = ByteTokenizer(a_vocabulary), PieceTokenizer(b_model)
        self.sizes = [np.array([len(t) for t in side.bytes]) for side in (self.a, self.b)]
        # The text of each id, followed by a comma, or by what ends the group's tokens of this side.
        self.texts = [np.array([f"{i}{end}" for i in range(len(side.bytes)) for end in (",", stop)], object)
                      for side, stop in ((self.a, "|"), (self.b, ";"))]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        if not text:
            return [], []
        whole = (" " + text).encode("utf-8", "surrogatepass")
        sides = self.a(" " + text), self.b(text)
        if any(b"".join(map(side.bytes.__getitem__, ids)) != whole for side, ids in zip((self.a, self.b), sides)):
            return [], []
        return sides

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], tuple[np.ndarray, ...]]:
        """Counts and groups of each text, and the distinct linked pairs with text and number of links.

        A pair is its id of A, shifted by ``ID_BITS``, plus its id of B.
        """
        both = [self.tokens(t) for t in texts]
        counts = np.array([[len(a), len(b)] for a, b in both]).reshape(-1, 2)
        a, b = (np.fromiter(chain.from_iterable(own[side] for own in both), int) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])  # texts follow each other
        links, common = overlaps(a_ends, b_ends)
        text_of_a = np.repeat(np.arange(len(texts)), counts[:, 0])
        n = len(texts)
        text_of_link = text_of_a[links[:, 0]]
        found = {"n_a": counts[:, 0], "n_b": counts[:, 1],
                 "n_groups": np.bincount(text_of_a[common[:, 0] - 1], minlength=n),
                 "n_links": np.bincount(text_of_link, minlength=n)}
        pairs, times = np.unique((text_of_link << 2 * ID_BITS) + (a[links[:, 0]] << ID_BITS) + b[links[:, 1]],
                                 return_counts=True)
        return found, self._groups(a, b, common, counts), (pairs >> 2 * ID_BITS, pairs % (1 << 2 * ID_BITS), times)

    def _groups(self, a: np.ndarray, b: np.ndarray, common: np.ndarray, counts: np.ndarray) -> list[str]:
        """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(a) + len(b), object)
        ends = np.r_[[[0, 0]], common]
        for side, ids in enumerate((a, b)):
            group = np.repeat(np.arange(len(common)), np.diff(ends[:, side]))
            last = np.zeros(len(ids), int)
            last[common[:, side] - 1] = 1
            out[np.arange(len(ids)) + ends[group + side, 1 - side]] = self.texts[side][2 * ids + last]
        stops = np.cumsum(counts.sum(axis=1))
        return ["".join(out[i:j])[:-1] for i, j in zip(np.r_[0, stops[:-1]].tolist(), stops.tolist())]


def _batches(parts: Iterator[pd.DataFrame], chars: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of so many rows that they have about ``chars`` characters."""
    ids, texts, size = [], [], 0
    for part in parts:
        for one, text in zip(part["doc_id"], part["text"]):
            ids.append(one)
            texts.append(text)
            size += len(text or "") + 100
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def aligned_documents(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, doc_id: str = "doc_id",
                      text: str = "text", render: Callable[[str], str] = str, chunk_pairs: int = 3_000_000) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, n_best and count_sum of every row.

    ``groups`` are the token ids of each group; ``render`` may turn them into something
    shorter. A pair of ids counts once for each row that has it linked: ``count_sum``
    adds these counts over the row's links, and ``n_best`` is the number of links whose
    count is the highest that their id of A has. ``chunk_pairs`` bounds the distinct pairs,
    counted for each document, that are held at a time.
    """
    ship_package()
    folder = os.environ.get("TOKENIZER_DIR", "")
    with (open(a_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a_file,
          open(b_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b_file):
        shared = docs.sparkSession.sparkContext.broadcast({"files": (a_file.read(), b_file.read())})

    counted = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string"
    schema = f"{counted}, places binary, times binary, chunk long, pair long, held long"
    columns = [field.split()[0] for field in schema.split(", ")]

    def align(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        held = shared.value  # the same object for all tasks of a worker process
        if "aligner" not in held:
            held["aligner"] = Aligner(*held["files"])
        aligner, chunk = held["aligner"], TaskContext.get().partitionId() << 32
        waiting, size = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            pairs, place = np.unique(np.concatenate([p for _, p, _ in waiting]), return_inverse=True)
            yield pd.DataFrame(dict.fromkeys(columns) | {
                "chunk": chunk, "pair": pairs, "held": np.bincount(place, minlength=len(pairs))})
            at = 0
            for frame, own, stops in waiting:
                places = [p.tobytes() for p in np.split(place[at:at + len(own)].astype("<i4"), stops)]
                at += len(own)
                yield pd.DataFrame(dict.fromkeys(columns) | dict(frame) | {"chunk": chunk, "places": places})

        for ids, texts in _batches(parts, 1 << 20):
            counts, groups, (row, pair, times) = aligner.align(texts)
            stops = np.searchsorted(row, np.arange(1, len(texts)))
            frame = pd.DataFrame({"doc_id": pd.Series(ids, dtype="object"), **counts,
                                  "groups": [render(g) if g else "" for g in groups],
                                  "times": [t.tobytes() for t in np.split(times.astype("<i4"), stops)]})
            waiting.append((frame, pair, stops))
            size += len(pair)
            if size >= chunk_pairs:
                yield from flush()
                waiting, size, chunk = [], 0, chunk + 1
        if waiting:
            yield from flush()

    rows = materialize(docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        align, schema), "aligned_tokens")
    pairs = rows.filter("pair IS NOT NULL").select("chunk", "pair", "held")
    totals = materialize(pairs.groupBy("pair").agg(F.sum("held").alias("total")), "pair_totals")
    a_id = F.shiftright("pair", ID_BITS).alias("a_id")
    best = totals.groupBy(a_id).agg(F.max("total").alias("most"))  # one row for each id of A at most
    totals = totals.withColumn("a_id", a_id).join(F.broadcast(best), "a_id").select(
        "pair", "total", (F.col("total") == F.col("most")).alias("best"))

    def add(one: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        total, top = known["total"].to_numpy("i8"), known["best"].to_numpy(bool)
        links = [(np.frombuffer(p, "<i4"), np.frombuffer(t, "<i4")) for p, t in zip(one["places"], one["times"])]
        one["n_best"] = [int(t[top[p]].sum()) for p, t in links]
        one["count_sum"] = [int((t * total[p]).sum()) for p, t in links]
        return one.drop(columns=["places", "times", "chunk"])

    own = rows.filter("pair IS NULL").drop("pair", "held")
    known = pairs.join(totals, "pair").select(F.col("chunk").alias("of"), "pair", "total", "best")
    return own.groupBy("chunk").cogroup(known.groupBy("of")).applyInPandas(
        add, f"{counted}, n_best long, count_sum long",
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How both tokenizers cut every document, with a digest of the groups."""
    found = aligned_documents(read_table(spark, data_dir, "documents"),
                              render=lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return found.withColumnRenamed("groups", "groups_sha256")
