"""Catalog sources and sinks.

The catalog (``sample_id, catalog_content, image_link, price, split``) arrives
either as Parquet or as headered CSV whose text fields span lines and hold
quotes.  Ingest keeps one row per product, quarantines rows with an unknown
split, and writes a table partitioned by split so later jobs prune to the
split they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.sources import keyed_table

SPLITS = ("train", "test")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("catalog_content", T.StringType()),
        T.StructField("image_link", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("split", T.StringType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("price", T.DoubleType())]
)


def by_header(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """``schema`` in the order of the file's header, as CSV fields are matched by place; unknown columns become text."""
    types = {f.name: f.dataType for f in schema.fields}
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    return T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])


def read_catalog_csv(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a headered catalog CSV with multi-line, quoted text and a declared schema, whatever the order of its columns.

    ``price`` is optional in the file (test files have none); ``split`` is set
    from the argument when the file has no such column.  A multi-line CSV
    cannot be split inside a file, so the result is repartitioned by key.
    """
    schema = by_header(spark, path, CATALOG_SCHEMA)
    header = schema.fieldNames()
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if "price" not in header:
        df = df.withColumn("price", F.lit(None).cast("double"))
    if "split" not in header:
        df = df.withColumn("split", F.lit(split).cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*CATALOG_SCHEMA.fieldNames()).repartition(parts, "sample_id")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the columns of ``schema`` from a prepared CSV table (features, labels or predictions), found by their names.

    An empty field is NULL.
    """
    found = spark.read.schema(by_header(spark, path, schema)).option("header", True).option("escape", '"').csv(path)
    return found.select(*schema.fieldNames())


def valid_split(df: DataFrame) -> DataFrame:
    return df.where(F.col("split").isin(*SPLITS))


def quarantined(df: DataFrame) -> DataFrame:
    """Rows whose split is neither 'train' nor 'test' (NULL included)."""
    return df.where(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False)))


def distinct_listings(listings: DataFrame) -> DataFrame:
    """One row per sample_id.

    Rows that share a sample_id are exact copies, so keeping any one of them is
    exact.  This hash-partitions by sample_id, the key every later join uses.
    """
    return listings.dropDuplicates(["sample_id"])


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Valid-split rows, one per sample_id, columns in catalog order."""
    return distinct_listings(valid_split(listings)).select(*CATALOG_SCHEMA.fieldNames())


def next_version(spark: SparkSession, path: str) -> str:
    """Folder of the next version ``v=<n>`` of the table at ``path`` (after every version present)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    taken = [-1]
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                taken.append(int(name[2:]))
    return f"{path.rstrip('/')}/v={max(taken) + 1}"


def write_catalog(df: DataFrame, path: str) -> str:
    """Write the clean catalog, partitioned by split, as a new version; return its folder."""
    target = next_version(df.sparkSession, path)
    df.write.mode("errorifexists").partitionBy("split").parquet(target)
    return target


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The clean catalog at ``path`` as the last complete run left it; ``path`` may also be the folder of one version."""
    return spark.read.parquet(keyed_table.current(spark, path) or path).select(*CATALOG_SCHEMA.fieldNames())


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a feature table, audit log or report as a new version ``v=<n>``; return its folder.

    Earlier versions are never overwritten, so a DataFrame read from one stays
    valid while a rerun writes the next; the newest folder is the current table.
    """
    target = next_version(df.sparkSession, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(target)
    else:
        writer.parquet(target)
    return target


def write_predictions(df: DataFrame, root: str, run_id: str) -> str:
    """Write ``sample_id,price`` with a header into a new folder for this run.

    Earlier runs live in their own folders and are never touched; writing to an
    existing run folder is an error.
    """
    path = os.path.join(root, run_id)
    df.select(F.col("sample_id").cast("bigint"), F.col("price").cast("double")).write.mode(
        "errorifexists"
    ).option("header", True).csv(path)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PREDICTION_SCHEMA)
