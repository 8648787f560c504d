"""Link-table joins with suffixed clashing columns, and left-wins joins.

The exports connect entities through two-column link tables. A link join is
``link JOIN left ON link.left_key = left.id JOIN right ON link.right_key =
right.id``: inner, exact equality, so NULL or unmatched keys never match and
repeated rows on any side multiply. Columns that both entity tables carry get a
suffix (``id`` becomes ``id_1`` and ``id_2``).

Join strategy is left to Catalyst and AQE: the carrier table is small and is
broadcast when its measured size is under the broadcast threshold; large sides
shuffle on the join key, and AQE splits the partition of a hot booking id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suffix_clashes(left: DataFrame, right: DataFrame, suffixes=("_1", "_2"),
                   keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Rename the columns both sides share (except ``keep``) with suffixes."""
    shared = [c for c in left.columns if c in right.columns and c not in keep]
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return left, right


def link_join(link: DataFrame, left: DataFrame, right: DataFrame,
              link_left_key: str, link_right_key: str,
              left_id: str = "id", right_id: str = "id",
              suffixes=("_1", "_2")) -> DataFrame:
    """link JOIN left JOIN right, inner, keeping the link keys.

    Clashing entity column names are suffixed. NULL keys are filtered before
    the joins (Catalyst also infers this), so they never reach a shuffle.
    """
    left_r, right_r = suffix_clashes(left, right, suffixes)
    lid = left_id + suffixes[0] if left_id in right.columns else left_id
    rid = right_id + suffixes[1] if right_id in left.columns else right_id
    out = (link.where(F.col(link_left_key).isNotNull() & F.col(link_right_key).isNotNull())
           .join(left_r, F.col(link_left_key) == F.col(lid), "inner")
           .join(right_r, F.col(link_right_key) == F.col(rid), "inner"))
    return out


def join_left_wins(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` after dropping right columns the left already has."""
    shared = [c for c in right.columns if c in left.columns and c != key]
    return left.join(right.drop(*shared), key, "inner")


def join_three(t1: DataFrame, t2: DataFrame, t3: DataFrame, key_1_2: tuple[str, str],
               key_1_3: tuple[str, str]) -> DataFrame:
    """(t1 JOIN t2) JOIN t3, inner, on the named key pairs.

    Clashing names get ``_1``/``_2`` in the first join and ``_12``/``_3`` in
    the second. Keys are compared with their own types; cast both sides to the
    same type first if they differ (never through a double for 17-digit ids).
    """
    left, right = suffix_clashes(t1, t2, ("_1", "_2"))
    k1 = key_1_2[0] + "_1" if key_1_2[0] in t2.columns else key_1_2[0]
    k2 = key_1_2[1] + "_2" if key_1_2[1] in t1.columns else key_1_2[1]
    first = left.join(right, F.col(k1) == F.col(k2), "inner")
    k13 = key_1_3[0] + "_1" if key_1_3[0] in t2.columns else key_1_3[0]
    first = first.withColumnRenamed(k13, "__k13")
    left, right = suffix_clashes(first, t3, ("_12", "_3"))
    k3 = key_1_3[1] + "_3" if key_1_3[1] in first.columns else key_1_3[1]
    return left.join(right, F.col("__k13") == F.col(k3), "inner").withColumnRenamed("__k13", k13)


def pair_by_id(features: DataFrame, labels: DataFrame, key: str = "id") -> DataFrame:
    """Feature columns beside label columns of the rows sharing ``key`` (inner).

    Repeated keys multiply, as with any inner join; check uniqueness first
    when one row per key is required.
    """
    return features.join(labels, key, "inner")
