"""The early / on-time / late label, as native column expressions.

The label, including its deliberate asymmetry: punctuality p and duration d
are first rounded half to even; the hour bucket is
floor((p - d) / 60) when p > 0 and floor(p / 60) otherwise, so an arrival
0 < p < d minutes late lands in bucket -1. The class clamps the bucket to
-1, 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The handling code of the bookings the label is defined for.
OUTBOUND = "E02_OUTBOUND"
# Default inclusive range of hour buckets kept by the range filter.
HOUR_BUCKET_RANGE = (-48, 24)


def round_half_even(col: Column | str) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2, 3.5 -> 4), as bigint."""
    return F.bround(F.col(col) if isinstance(col, str) else col, 0).cast("bigint")


def hour_bucket(p_rounded: Column, d_rounded: Column) -> Column:
    """floor((p - d) / 60) for p > 0, else floor(p / 60); true division."""
    minutes = F.when(p_rounded > 0, p_rounded - d_rounded).otherwise(p_rounded)
    return F.floor(minutes / F.lit(60.0)).cast("bigint")


def clamp_class(bucket: Column, lo: int = -1, hi: int = 1) -> Column:
    """Clamp an hour bucket into [lo, hi]; NULL stays NULL."""
    return (F.when(bucket < lo, F.lit(lo))
             .when(bucket > hi, F.lit(hi))
             .otherwise(bucket)).cast("int")


def punctuality_class(punctuality: Column | str, duration: Column | str) -> Column:
    """The -1 / 0 / 1 class from raw punctuality and duration minutes."""
    return clamp_class(hour_bucket(round_half_even(punctuality), round_half_even(duration)))
