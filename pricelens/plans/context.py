"""Per-job access to the input tables and the job's output folders."""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import load_table, work_dir
from pricelens.sources.catalog import distinct_listings


class Tables:
    """Input tables of one data folder and the output folders derived from it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def products(self) -> DataFrame:
        """One row per sample_id (copies share every column)."""
        return distinct_listings(self.listings)

    @property
    def train_priced(self) -> DataFrame:
        """Train products with a usable (non-NULL, non-NaN) price."""
        p = self.products
        return p.where((F.col("split") == "train") & F.col("price").isNotNull() & ~F.isnan("price"))

    @cached_property
    def tag(self) -> str:
        digest = hashlib.sha1(os.path.abspath(self.data_dir).encode()).hexdigest()[:8]
        return f"{os.path.basename(self.data_dir) or 'data'}-{digest}"

    def out(self, *parts: str) -> str:
        """Output path for this data folder under the shared work folder."""
        return work_dir(self.spark, self.tag, *parts)
