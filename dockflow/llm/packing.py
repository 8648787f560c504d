"""Packing of tokenized documents into training sequences of fixed length.

Each document becomes its token ids and an end token. Documents longer than a
sequence are cut into pieces of full length; only the last piece may be shorter.
The pieces are packed by bounded-space online best-fit: each goes into the
fullest open sequence with room for it. A bitset keyed by free space finds that
sequence in constant time. At most ``open_bins`` sequences are open; beyond that
the fullest is closed. Pieces are dealt over tasks by a hash, so the work is even
and no task sees more than about ``pieces_per_task`` small rows.

Only ids, counts and a checksum travel between tasks; token ids are made again
from the text where they are needed. Null texts count as empty and hold only the
end token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.materialize import materialize
from dockflow.operators.workers import ship_package

END = (0).to_bytes(4, "little")


#: Texts of these characters are their own normal form, apart from case.
_PLAIN = re.compile("[ \n!-~À-ÖØ-öø-ÿ]*")
#: How the vocabulary splits such a text once it is in lower case.
_SPLIT = re.compile("[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^ \na-z0-9ß-öø-ÿ]+")
#: The vocabulary writes each byte as one visible character: itself, or one from 256 on.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
_BYTES = {b: chr(b) for b in _VISIBLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class StemIds(dict):
    """Token ids of stems, each looked up when first asked for; forgotten beyond ``memory`` stems."""

    def __init__(self, model, memory: int):
        super().__init__()
        self.model, self.memory = model, memory

    def __missing__(self, stem: str) -> bytes:
        if len(self) >= self.memory:
            self.clear()
        shown = stem if stem.isascii() else "".join([_BYTES[b] for b in stem.encode()])
        found = self[stem] = _packed([t.id for t in self.model.tokenize(shown)])
        return found


class TextIds:
    """Token ids of texts as little-endian 32-bit values.

    The vocabulary drops white space and never merges across it or across the
    borders of letters, digits and punctuation, so a text's ids are those of its
    stems in order. Stems repeat, so few reach the tokenizer. Texts that spell out an
    added token, such as one for the end of a text, reach it whole: the token has one id.
    """

    def __init__(self, vocabulary: str, memory: int = 400_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stems = StemIds(self.tokenizer.model, memory)

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._encoded(text)
        return self._of_stems(text)

    def _encoded(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _of_stems(self, text: str) -> bytes:
        if _PLAIN.fullmatch(text):
            return b"".join(map(self.stems.__getitem__, _SPLIT.findall(text.lower())))
        words = text.replace("\n", " ").split(" ")
        if len(words) > 1:
            return b"".join(map(self._of_stems, words))
        return self._encoded(text)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BestFit:
    """Open sequences in a bitset by free space: bit f is set if one has f tokens free."""

    def __init__(self, size: int, open_bins: int):
        self.size, self.open_bins = size, open_bins
        self.bits = self.open = self.used = 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, bits: int, above: int) -> tuple[int, int]:
        free = above + (bits & -bits).bit_length() - 1
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return free, number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and the offset in it."""
        fits = self.bits >> length
        if fits:
            free, number = self._take(fits, length)
        else:
            free, number = self.size, self.used
            self.used += 1
        if rest := free - length:
            if self.open == self.open_bins:
                self._take(self.bits, 0)
            self.by_free[rest].append(number)
            self.bits |= 1 << rest
            self.open += 1
        return number, self.size - free


def token_pieces(docs: DataFrame, vocabulary_path: str, size: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every row."""
    ship_package()
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        held = shared.value  # the same object for all tasks of a worker process, so stems are kept
        if "ids" not in held:
            held["ids"] = TextIds(held["vocabulary"])
        ids_of = held["ids"]
        for part in parts:
            rows = []
            for doc, one in zip(part["doc_id"], part["text"]):
                ids = ids_of(one or "") + END
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at:at + 4 * size]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType
    return docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long",
    ).withColumn("doc_id", F.col("doc_id").cast(kind))


def pack(pieces: DataFrame, size: int, open_bins: int = 4096,
         pieces_per_task: int = 100_000) -> DataFrame:
    """``pieces`` with sequence_id and offset; ``pieces`` must be a written table."""
    ship_package()
    tasks = 1 + pieces.count() // pieces_per_task

    def fill(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = BestFit(size, open_bins)
        for part in parts:
            placed = [bins.place(n) for n in part["length"].tolist()]
            yield part.assign(sequence_id=[x[0] for x in placed], offset=[x[1] for x in placed])

    order = [F.xxhash64("doc_id", "piece"), "doc_id", "piece", "ids_crc32"]
    dealt = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(*order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = dealt.mapInPandas(fill, f"{schema}, sequence_id long, offset long")
    return packed.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 40)
                             + F.col("sequence_id"))


def packed_documents(docs: DataFrame, vocabulary_path: str | None = None,
                     size: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(materialize(token_pieces(docs, path, size), "token_pieces"), size)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return packed_documents(read_table(spark, data_dir, "documents"))
