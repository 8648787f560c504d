"""Top-1 row per key as an aggregate, not a window.

``row_number() OVER (PARTITION BY key ORDER BY ...) = 1`` sorts every row of a
key inside one task; a key holding a tenth of the table (the standing shuttle
booking does) then stalls one task. ``max(struct(order..., payload...))`` is an
ordinary hash aggregate instead: each map task keeps one row per key before
the shuffle, so a hot key costs one row per map task.

Struct comparison in Spark orders a NULL field below any value, field by field.
Each ordering term therefore becomes ``(is_not_null, value)`` so that NULLs
rank last in either direction, and ascending numeric terms are negated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_fields(order: Sequence[tuple[str, str]]) -> list[Column]:
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNotNull().alias(f"__nn{i}"))
        if direction == "desc":
            fields.append(c.alias(f"__o{i}"))
        elif direction == "asc":
            fields.append((-c).alias(f"__o{i}"))
        else:
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return fields


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                 payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (NULLs last), with ``payload``.

    ``order`` is a list of ``(column, 'asc' | 'desc')``; ascending terms must be
    numeric. Rows that tie on every ordering term are resolved by comparing the
    payload, so the choice is deterministic.
    """
    order_cols = [name for name, _ in order]
    carried = [c for c in payload if c not in order_cols]
    best = F.max(F.struct(*_order_fields(order),
                          *[F.col(c).alias(c) for c in order_cols],
                          *[F.col(c).alias(c) for c in carried])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order_cols + carried])


def running_top1(df: DataFrame, key: str, step: str, order: Sequence[tuple[str, str]],
                 payload: Sequence[str]) -> DataFrame:
    """The first row by ``order`` among those of a ``key`` up to each ``step`` that it has.

    The best row of each step is an aggregate, so the window that carries the
    winner on sees one row per key and step, however many rows a key has.
    """
    best = F.max(F.struct(*_order_fields(order), *[F.col(c).alias(c) for c in payload]))
    so_far = Window.partitionBy(key).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    steps = df.groupBy(key, step).agg(best.alias("__best"))
    return steps.withColumn("__best", F.max("__best").over(so_far)).select(
        key, step, *[F.col(f"__best.{c}").alias(c) for c in payload])


def any_row_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key; where rows differ, the largest by payload (deterministic)."""
    best = F.max(F.struct(*[F.col(c).alias(c) for c in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])
