"""Top-k per group that stays distributed when one group is huge.

A plain ``row_number`` window over a group sorts the whole group in one task.
Here rows are first cut to k per (group, salt bucket), where the bucket is a
hash of a row key, so a hot group is spread over many tasks; only k × buckets
candidates per group reach the final window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    k: int,
    salt_cols: list[str],
    rank_col: str = "rank",
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*groups).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
