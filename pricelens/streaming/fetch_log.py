"""Structured Streaming over the image-fetch log.

Rows can be logged days after the attempt started (``fetched_at``), log files
can arrive in any order, and some rows are delivered twice.  No row is ever too
late to count.  The pipeline has two layers:

1. **Clean log** (``dedup_log``): every attempt once, appended to a Parquet
   table by the exactly-once file sink.  The ids seen so far are the stream's
   state, spread over its partitions; for very long logs use Spark's RocksDB
   state store, which keeps them on disk.
2. **Views over the clean log**: hourly outcome counts, per-product download
   state and throttling alerts.  Each reads the clean table as a stream, keeps
   its aggregation state in the checkpoint and upserts the changed rows into a
   keyed table, so late rows update earlier windows and a restart never
   double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators import fetch_log as fl
from pricelens.sources import keyed_table

def read_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The fetch log files at ``path`` as a stream; it may be a pattern and match files as well as folders of files."""
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(path)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def dedup_log(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append each attempt once to the clean log table (exactly once across restarts)."""
    clean = stream.dropDuplicates(["attempt_id"])
    writer = (
        clean.select(*fl.LOG_COLUMNS)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer)


def _upsert_into(path: str, keys: list[str]):
    def write(batch: DataFrame, _batch_id: int) -> None:
        keyed_table.merge(batch, path, keys)

    return write


def hourly_outcomes(clean: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep hourly outcome counts of the clean log current; late rows update their window."""
    agg = fl.hourly_outcomes(clean)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_into(table, ["window_start"]))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer)


def download_state(clean: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert each product's download state as its attempts arrive, in any order."""
    agg = fl.outcomes_by_product(clean)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_into(table, ["sample_id"]))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer)


def throttle_alerts(clean: DataFrame, counts_table: str, alerts_table: str, checkpoint: str) -> StreamingQuery:
    """Keep ten-minute throttling counts current and rewrite the alert table as windows change."""
    counts = fl.throttle_windows(clean)

    def write(batch: DataFrame, _batch_id: int) -> None:
        merged = keyed_table.merge(batch, counts_table, ["window_start"])
        fl.alerts(merged).write.mode("overwrite").parquet(alerts_table)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer)


def read_clean_stream(spark: SparkSession, table: str) -> DataFrame:
    """The clean log table (written by ``dedup_log``) as a stream."""
    return spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)
