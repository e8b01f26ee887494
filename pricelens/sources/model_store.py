"""Saved models in numbered versions, of which the newest complete one is in use.

A version is written to a folder of its own and counts from the moment its ``_SUCCESS`` file exists, which is created last
and in one step.  So a stop at any moment leaves the previous model in use, whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pricelens.sources import keyed_table
from pricelens.sources.catalog import next_version


def publish(spark: SparkSession, path: str, save: Callable[[str], None]) -> str:
    """Let ``save`` write a new version of the model at ``path``, then put it into use; return its folder."""
    folder = next_version(spark, path)
    save(folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return folder


def load(spark: SparkSession, path: str) -> PipelineModel | None:
    """The pipeline in use, if there is one."""
    folder = keyed_table.current(spark, path)
    return PipelineModel.load(folder) if folder else None
