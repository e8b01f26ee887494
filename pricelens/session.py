"""Session helpers: shared work folder, table loading and small-side joins.

Everything the library writes (clean tables, fitted models, prediction runs,
stream checkpoints) goes under one shared folder.  That folder is taken from
the session: ``pricelens.work.dir`` if set, else ``spark.checkpoint.dir``.  Only
when neither is set and the session runs in local mode does the library make
its own folder, so a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "pricelens.work.dir"

# Largest number of rows a lookup side may have before a join stops being
# broadcast and falls back to a shuffled join.
BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the shared work folder for tables, models and runs."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        # The configured folder itself: Spark's own checkpoints go to a subfolder with a new name in each application.
        shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        root = os.path.join(shared, "pricelens")
    return os.path.join(root, *parts)


def new_run_id(prefix: str = "run") -> str:
    """A fresh, unique run name for outputs that must never overwrite earlier runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and return the reloaded frame.

    Used before iterative work (model fitting over folds) so that a lost
    executor recomputes from the checkpoint, not from the raw scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup side, broadcasting it only when its row count is known small.

    ``rows`` is the lookup's row count when the caller already knows it; it is
    counted otherwise.  Above ``BROADCAST_ROWS`` the join is left to the planner
    (sort-merge or shuffled hash join, with AQE skew handling).
    """
    n = lookup.count() if rows is None else rows
    side = F.broadcast(lookup) if n <= BROADCAST_ROWS else lookup
    return df.join(side, on=on, how=how)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors (Arrow-batched image decoding, model
    scoring helpers) need the package there; when it is not installed on the
    executors, a zip of it is distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zdir = tempfile.mkdtemp(prefix="pricelens-pkg-")
    zpath = os.path.join(zdir, "pricelens.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
