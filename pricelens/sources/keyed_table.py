"""A Parquet table keyed by columns, updated by merge.

Each merge writes a complete new version folder ``v=<n>``; a version counts
only once Spark has written its ``_SUCCESS`` marker, so a run stopped midway
leaves the previous version in force.  A merge keeps every existing key,
replaces the rows of keys present in the new rows, and adds new keys; merging
the same rows again yields an identical version.  Old versions stay until the
owner prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the table at ``path``, ascending."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def current(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed version, if there is one."""
    committed = versions(spark, path)
    return f"{path.rstrip('/')}/v={committed[-1]}" if committed else None


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version, or None when the table has none."""
    folder = current(spark, path)
    return spark.read.parquet(folder) if folder else None


def merge(updates: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` (one row per key) into the table and return the new version."""
    spark = updates.sparkSession
    current = read(spark, path)
    if current is None:
        merged = updates
    else:
        changed = updates.select(*current.columns).exceptAll(current)
        if changed.isEmpty():
            return current
        kept = current.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    v = versions(spark, path)
    nxt = (v[-1] + 1) if v else 0
    target = f"{path.rstrip('/')}/v={nxt}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
