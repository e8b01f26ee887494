"""Quantiles without gathering a column in one task: exact ones, and approximate ones in a single pass.

``percentile`` keeps every value of a group in one task's memory.  Here the
values are range-partitioned and sorted across the cluster instead; each row
gets its rank within its group from a per-partition offset table (one row per
partition and group), and only the rows at the ranks that a quantile needs
(two per quantile) reach the driver.  Quantiles count equal values first, so
ties take no room.  Interpolation is linear between closest
ranks: position ``p × (n − 1)`` in the sorted values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def ranked(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    """Add ``_rank`` (0-based rank of ``value`` within its group) and ``_n`` (group size).

    NULL values are dropped.  Ties get consecutive ranks, which is all a
    quantile needs.  The result is checkpointed so that the ranks computed from
    partition offsets stay consistent with the rows they number.
    """
    groups = groups or []
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    base = df.select(*groups, value).where(F.col(value).isNotNull())
    sorted_ = (
        base.repartitionByRange(parts, *groups, value)
        .sortWithinPartitions(*groups, value)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_ord", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = sorted_.groupBy("_part", *groups).agg(F.min("_ord").alias("_first"), F.count("*").alias("_cnt"))
    w = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    blocks = blocks.select(
        "_part",
        *groups,
        "_first",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    # One row per (partition, group): bounded by partitions × groups.
    return sorted_.join(F.broadcast(blocks), ["_part", *groups]).select(
        *groups,
        value,
        (F.col("_ord") - F.col("_first") + F.col("_off")).alias("_rank"),
        F.col("_n"),
    )


def counted(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Each distinct ``value`` of a group once, with the ranks ``_first`` to ``_last`` that it takes and the group's size.

    Equal values are counted before they are sorted, so that a value which most rows share is a single row.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    base = df.select(*groups, value).where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_cnt"))
    sorted_ = (
        base.repartitionByRange(parts, *groups, value).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    )
    blocks = sorted_.groupBy("_part", *groups).agg(F.sum("_cnt").alias("_cnt"))
    w = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    blocks = blocks.select(
        "_part",
        *groups,
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    within = F.sum("_cnt").over(Window.partitionBy("_part", *groups).orderBy(value))
    # One row per (partition, group): bounded by partitions x groups.
    ranks = sorted_.withColumn("_upto", within).join(F.broadcast(blocks), ["_part", *groups])
    last = F.col("_off") + F.col("_upto") - 1
    return ranks.select(*groups, value, (last - F.col("_cnt") + 1).alias("_first"), last.alias("_last"), "_n")


def quantile_rows(df: DataFrame, value: str, probs: list[float], groups: list[str] | None = None) -> list[dict]:
    """Exact linear-interpolated quantiles per group, as a list of small dicts.

    Each dict holds the group values, ``n`` and ``q`` (the list of quantiles in
    ``probs`` order).  Groups with no non-NULL value are absent.
    """
    groups = groups or []
    needed = F.lit(False)
    for p in probs:
        for rank in (F.floor(F.lit(p) * (F.col("_n") - 1)), F.ceil(F.lit(p) * (F.col("_n") - 1))):
            needed = needed | rank.between(F.col("_first"), F.col("_last"))
    by_group: dict[tuple, list] = {}
    for row in counted(df, value, groups).where(needed).collect():  # two rows at most for each quantile of a group
        by_group.setdefault(tuple(row[g] for g in groups), []).append(row)
    out = []
    for key, rows in by_group.items():
        n = rows[0]["_n"]

        def at(rank: int) -> float:
            return next(r[value] for r in rows if r["_first"] <= rank <= r["_last"])

        quantiles = []
        for p in probs:
            place = p * (n - 1)
            low, high = at(math.floor(place)), at(math.ceil(place))
            quantiles.append(low if low == high else low + (place - math.floor(place)) * (high - low))
        out.append({**dict(zip(groups, key)), "n": n, "q": quantiles})
    return out


def quantiles(df: DataFrame, value: str, probs: list[float]) -> list[float] | None:
    """Exact quantiles of one column; None when it has no value."""
    rows = quantile_rows(df, value, probs)
    return rows[0]["q"] if rows else None


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float] | None]:
    """Exact quantiles of several numeric columns in one ranked pass (columns unpivoted)."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in cols])
        ).alias("_kv")
    ).select("_kv._col", "_kv._v")
    rows = quantile_rows(long, "_v", probs, ["_col"])
    out: dict[str, list[float] | None] = {c: None for c in cols}
    for row in rows:
        out[row["_col"]] = row["q"]
    return out


def position_quantiles(df: DataFrame, array: str, probs: list[float]) -> dict[int, list[float]]:
    """Exact quantiles of each position of an array column."""
    places = df.select(F.posexplode(array).alias("_i", "_x"))
    return {row["_i"]: row["q"] for row in quantile_rows(places, "_x", probs, ["_i"])}


def one_row(spark: SparkSession, values: dict, types: dict[str, T.DataType]) -> DataFrame:
    """A one-row DataFrame of fitted statistics (for joins and reports)."""
    schema = T.StructType([T.StructField(k, types[k]) for k in values])
    return spark.createDataFrame([tuple(values[k] for k in values)], schema)


GRID = 1000  # up to this many rows an approximate quantile is the value nearest to its rank


def approx_quantiles(value: Column, points: list[float], accuracy: int) -> Column:
    """Aggregate: an array with a value of ``value`` for each of ``points``, in bounded memory; null without any value.

    The rank of each lies near ``p * (n - 1)``.  ``percentile_approx`` rounds ``p * n`` up instead, which is up to one rank
    away.  That matters in small groups only, so these take the right one of ``GRID`` evenly spaced percentages.
    """
    n = F.count(value)
    # Just below each step, so that rounding errors never reach the next rank.
    steps = [(i + 1) / GRID - 1e-9 for i in range(GRID)]
    found = F.percentile_approx(value, [*steps, *points], accuracy)
    chosen = [
        F.get(found, F.when(n <= GRID, F.floor(GRID * F.round(p * (n - 1)) / n)).otherwise(GRID + i).cast("int"))
        for i, p in enumerate(points)
    ]
    return F.when(n > 0, F.array(*chosen))
