"""Text-to-value parsing rules for CSV exports, as native expressions.

* Null tokens: a field that is empty or exactly ``NA``, ``NULL``, ``nan`` or
  ``N/A`` is missing.
* Timestamp: year-month-day hour:minute:second with dashes, one space and
  colons; month, day and time parts may be unpadded; the date must exist
  (2025-02-30 fails).
* Number: optional sign, digits with an optional fraction, optional exponent;
  surrounding spaces are ignored.
* Boolean: ``True``, ``true``, ``1`` are true; ``False``, ``false``, ``0`` are
  false; anything else (``yes``) is not a boolean. A plain boolean cast would
  accept ``yes``, so the tokens are listed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts read as missing values.
NULL_TOKENS = ["", "NA", "NULL", "nan", "N/A"]
# Field texts read as booleans.
TRUE_TOKENS = ["True", "true", "1"]
FALSE_TOKENS = ["False", "false", "0"]
BOOLEAN_TOKENS = TRUE_TOKENS + FALSE_TOKENS

TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def null_if_token(c: Column) -> Column:
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_timestamp(c: Column) -> Column:
    """The value as a zone-less timestamp, or NULL when it is not one."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, TIMESTAMP_PATTERN, i).cast("int")
    shaped = c.rlike(TIMESTAMP_PATTERN)
    in_range = (part(4) <= 23) & (part(5) <= 59) & (part(6) <= 59) & (part(1) >= 1)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(shaped & in_range, ts)


def is_timestamp(c: Column) -> Column:
    return parse_timestamp(c).isNotNull()


def is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column) -> Column:
    """The value as a double under the number rule, else NULL."""
    return F.when(is_number(c), F.trim(c).try_cast("double"))


def parse_integer(c: Column) -> Column:
    """The value as a 64-bit integer, else NULL (also when it overflows)."""
    return F.when(F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False)), F.trim(c).try_cast("bigint"))


def parse_boolean(c: Column) -> Column:
    return (F.when(c.isin(*TRUE_TOKENS), F.lit(True))
             .when(c.isin(*FALSE_TOKENS), F.lit(False)))
