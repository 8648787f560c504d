"""Seeded, order-independent hashing for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
HASH_RANGE = 4294967296  # 16**8: the first 8 hex digits of an MD5


def split_hash(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_row(key: Column | str, share: float, seed: int = SPLIT_SEED) -> Column:
    """True for the held-out share of keys; depends on the key alone."""
    return split_hash(key, seed) < F.lit(share * HASH_RANGE)
