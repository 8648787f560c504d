"""Label encoding with a dictionary table.

Each value of an encoded column is replaced by its 0-based rank among the
sorted distinct non-null values of that column (binary order for strings:
'C0412-NL' and 'c0412-nl' are different values). The dictionary is an ordinary
table ``(column_name, value, code)``: fitting it is a distinct plus a rank,
applying it is a join, so a dictionary fitted on training rows can encode any
other rows, and values it has never seen get NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ordering import global_rank


def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, code)`` for the given columns of ``df``.

    The distinct values of all columns are stacked into one table and ranked as
    a whole, so a column with very many values isn't sorted in one task; a value's
    code is its distance from the first value of its column. Values are ordered in their own type (numbers
    numerically, strings by code point) and stored as text.
    """
    present = [c for c in columns if c in df.columns]
    by_type: dict[str, list[str]] = {}
    for c in present:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    parts = []
    for cols in by_type.values():
        stacked = (df.select(F.explode(F.array(*[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols]))
                        .alias("kv"))
                   .select("kv.column_name", "kv.v")
                   .where(F.col("v").isNotNull())
                   .distinct())
        placed = global_rank(stacked, [F.col("column_name"), F.col("v")], "__place")
        first = placed.groupBy("column_name").agg(F.min("__place").alias("__first"))
        ranked = placed.join(F.broadcast(first), "column_name").withColumn(
            "code", (F.col("__place") - F.col("__first")).cast("int"))
        parts.append(ranked.select("column_name", F.col("v").cast("string").alias("value"), "code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its code; values absent from the dictionary get NULL.

    No join is hinted: Spark broadcasts the dictionary if its measured bytes allow it.
    """
    out = df
    for c in columns:
        if c not in df.columns:
            continue
        codes = dictionary.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias("__value"), F.col("code").alias("__code"))
        out = (out.join(codes, F.col(c).cast("string") == F.col("__value"), "left")
                  .withColumn(c, F.col("__code")).drop("__value", "__code"))
    return out
