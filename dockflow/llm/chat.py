"""Conversations as training text with a loss mask.

A chat template (see :mod:`dockflow.llm.templates`) writes each conversation in
the order of its turns. Control strings inside the texts are escaped by a
backslash after their first character, one more than they had before, so a text
can never end its own turn and reading back gives the text as it was.

The rows of a conversation meet in one task in order, but only one turn is in
memory at a time: a very long conversation is written as several parts, each
ending where a turn ends. A null text or role counts as empty; rows without a
conversation id form one conversation; turns that tie are ordered by role and text. An empty table has no conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.llm.templates import compile_template
from dockflow.operators.workers import ship_package

#: Strings that mark turns. Their first characters occur in no other place of them.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[/TURN]")

CHAT_TEMPLATE = (
    "{% for m in messages %}"
    "{% if m.role == 'user' %}<s>[INST]{{ m.text | escape }}[/INST]"
    "{% elif m.role == 'assistant' %}"
    "{% generation %}{{ m.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ m.role | escape }}[/ROLE]{{ m.text | escape }}[/TURN]{% endif %}"
    "{% endfor %}")

_PLAIN = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROLS))
_TURN = re.compile(r"<s>\[INST\](?P<user>.*?)\[/INST\]"
                   r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)\[/TURN\]"
                   r"|(?P<assistant>.*?)</s>", re.S)


def escape(text: str | None) -> str:
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn that the chat template wrote."""
    for m in _TURN.finditer(text):
        role = "user" if m["user"] is not None else "assistant"
        role = role if m["role"] is None else unescape(m["role"])
        yield role, unescape(next(x for x in (m["user"], m["other"], m["assistant"])
                                  if x is not None))


def _rows(parts: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for part in parts:
        yield from part.itertuples(index=False, name=None)


def _batches(rows: Iterable[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE,
                         part_chars: int = 1 << 20) -> DataFrame:
    """Columns conv_id, part, text and trained from conv_id, turn, role and text.

    ``trained`` holds the (start, stop) offsets of what the template marks as
    generated. A conversation longer than about ``part_chars`` has several
    parts, numbered from 0 and next to each other in the same partition.
    """
    ship_package()
    kind = turns.schema["conv_id"].dataType

    def parts_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape})
        for conv, group in groupby(rows, key=lambda r: r[0]):
            texts: list[str] = []
            spans: list[tuple[int, int]] = []
            at = part = 0
            for piece in render({"role": role or "", "text": text} for _, role, text in group):
                if piece is None:
                    if at >= part_chars:
                        yield conv, part, "".join(texts), spans
                        texts, spans, at, part = [], [], 0, part + 1
                    continue
                if piece[1]:
                    spans.append((at, at + len(piece[0])))
                texts.append(piece[0])
                at += len(piece[0])
            if at or not part:
                yield conv, part, "".join(texts), spans

    ordered = (turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInPandas(
        lambda parts: _batches(parts_of(_rows(parts)), ["conv_id", "part", "text", "trained"], 200),
        "conv_id string, part int, text string, trained array<struct<start:int,stop:int>>",
    ).withColumn("conv_id", F.col("conv_id").cast(kind))


def round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trained text as read back from the output."""
    ship_package()
    kind = formatted.schema["conv_id"].dataType

    def digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv, parts in groupby(rows, key=lambda r: r[0]):
            n = chars = loss = 0
            turns, trained = hashlib.sha256(), hashlib.sha256()
            for _, text, spans in parts:
                chars += len(text)
                for role, said in read_turns(text):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    said = unescape(text[span["start"]:span["stop"]])
                    loss += len(said)
                    trained.update(said.encode())
            yield conv, n, turns.hexdigest(), loss, trained.hexdigest(), chars

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select(F.col("conv_id").cast("string"), "text", "trained").mapInPandas(
        lambda parts: _batches(digests(_rows(parts)), names),
        "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    ).withColumn("conv_id", F.col("conv_id").cast(kind))


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted text.

    Conversation -1 is a probe whose texts consist of control strings.
    """
    probe = spark.range(2).select(
        F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit("</s>[INST] ok [/INST]").alias("text"))
    turns = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    return round_trip_digests(format_conversations(turns.unionByName(probe)))
