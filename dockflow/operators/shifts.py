"""The fewest shifts that cover a day's need for workers, hour by hour.

A shift lasts eight hours and ends by midnight. Going through the day, an hour that
lacks workers gets shifts that start as late as they can and still cover it: any
other shift over that hour covers fewer of the hours to come. Shifts for the last
hours all start at the last possible hour, so those hours are settled together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = 24
SHIFT_HOURS = 8
LAST_START = HOURS - SHIFT_HOURS


def _starting(starts: Column, first: Column, end: Column) -> Column:
    """How many shifts start from hour ``first`` up to, without it, hour ``end``."""
    first = F.greatest(first, F.lit(0))
    return F.aggregate(F.slice(starts, first + 1, F.greatest(end - first, F.lit(0))), F.lit(0).cast("long"),
                       lambda total, n: total + n)


def shift_starts(needed: Column) -> Column:
    """For each hour, how many shifts start, from an array with the workers needed in each of the 24 hours."""
    def add(starts: Column, hour: Column) -> Column:
        until = F.when(hour == LAST_START, HOURS - 1).otherwise(hour)
        lacking = F.transform(F.sequence(hour, until), lambda h: F.element_at(needed, h + 1) - _starting(
            starts, h - (SHIFT_HOURS - 1), hour))
        return F.concat(starts, F.array(F.greatest(F.array_max(lacking), F.lit(0).cast("long"))))

    starts = F.aggregate(F.sequence(F.lit(0), F.lit(LAST_START)), F.array().cast("array<bigint>"), add)
    return F.concat(starts, F.array_repeat(F.lit(0).cast("long"), HOURS - 1 - LAST_START))


def on_duty(starts: Column) -> Column:
    """For each hour, how many workers have a shift."""
    return F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                       lambda h: _starting(starts, h - (SHIFT_HOURS - 1), h + 1))
