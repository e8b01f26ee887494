"""Seeded key hashes for folds and holdout splits.

A row's fold depends only on its key, never on row order or partitioning:
the first 8 hex digits of md5('<seed>:<sample_id>'), read as an unsigned
32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of a key: first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fold_of(key: Column, k: int = 5, seed: int = 42) -> Column:
    return (key_hash(key, seed) % k).cast("int")


def holdout_role(key: Column, fraction: float = 0.2, seed: int = 42) -> Column:
    """'valid' for the seeded ``fraction`` of keys, else 'fit'."""
    return F.when(key_hash(key, seed).cast("double") < F.lit(fraction * 2.0**32), F.lit("valid")).otherwise(F.lit("fit"))
