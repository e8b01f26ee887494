"""Fitted label codes: rank of a label among the distinct labels of the training rows.

The distinct labels are range-partitioned and sorted, each partition numbers
its own rows, and a per-partition offset (one small row per partition) turns
local numbers into global ranks.  No step puts all labels in one task, so the
encoder scales with the number of distinct labels, not with the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.session import BROADCAST_ROWS
from pricelens.sources import keyed_table
from pricelens.sources.catalog import next_version


def ordered_index(values: DataFrame, col: str, index_col: str = "code") -> DataFrame:
    """Give each distinct non-NULL ``col`` value its 0-based rank in code-point order.

    Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    spark = values.sparkSession
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        distinct.repartitionByRange(parts, col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: a proven small side.
    return ranged.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_off") + F.col("_local")).cast("int").alias(index_col)
    )


def fit_codes(train: DataFrame, col: str) -> DataFrame:
    """Code map ``(label, code)`` of ``col`` fitted on the training rows."""
    return ordered_index(train, col, "code").withColumnRenamed(col, "label")


def apply_codes(df: DataFrame, codes: DataFrame, col: str, out: str, unseen: int) -> DataFrame:
    """Replace ``col`` by its code; labels absent from the map (and NULL) get ``unseen``."""
    n = codes.count()
    side = codes.withColumnRenamed("label", "_label").withColumnRenamed("code", "_code")
    side = F.broadcast(side) if n <= BROADCAST_ROWS else side
    joined = df.join(side, df[col] == side["_label"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(unseen)).cast("int")).drop(
        "_label", "_code"
    )


def save_codes(codes: DataFrame, path: str) -> str:
    """Save a code map as a new version under ``path`` and return the version's folder."""
    target = next_version(codes.sparkSession, path)
    codes.write.mode("errorifexists").parquet(target)
    return target


def load_codes(spark, path: str) -> DataFrame:
    """The code map saved at ``path``: its newest committed version, or the folder itself."""
    latest = keyed_table.read(spark, path)
    return latest if latest is not None else spark.read.parquet(path)


def codes_path(root: str, name: str) -> str:
    return os.path.join(root, "codes", name)
