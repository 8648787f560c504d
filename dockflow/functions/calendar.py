"""Calendar parts of zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekend_flag(year: Column, month: Column, day: Column) -> Column:
    """1 when (year, month, day) is a real Saturday or Sunday, else 0.

    Invalid or missing parts give 0 rather than NULL. ``try_make_timestamp_ntz``
    turns an impossible date (Feb 30) into NULL instead of failing, and the
    year must lie in 1..9999.
    """
    valid_year = year.between(1, 9999)
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return (F.when(valid_year & ts.isNotNull() & (F.weekday(ts) >= 5), F.lit(1))
             .otherwise(F.lit(0))).cast("int")


def date_parts(ts_col: str, with_year: bool = False) -> list[Column]:
    """``<c>_month``, ``<c>_day``, ``<c>_hour`` (and ``<c>_year``) of a timestamp."""
    c = F.col(ts_col)
    parts = []
    if with_year:
        parts.append(F.year(c).alias(f"{ts_col}_year"))
    parts += [
        F.month(c).alias(f"{ts_col}_month"),
        F.dayofmonth(c).alias(f"{ts_col}_day"),
        F.hour(c).alias(f"{ts_col}_hour"),
    ]
    return parts


def is_weekend_of(ts_col: str) -> Column:
    c = F.col(ts_col)
    return weekend_flag(F.year(c), F.month(c), F.dayofmonth(c)).alias(f"{ts_col}_is_weekend")
