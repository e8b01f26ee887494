"""Streaming jobs over the fetch log, run to completion on the data present.

Each job processes whatever has arrived since its checkpoint
(``availableNow``) and returns its current output table.  Rerunning a job on
the same input changes nothing; rerunning after new files arrive processes
only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.context import Tables
from pricelens.sources import keyed_table
from pricelens.streaming import fetch_log as sfl


def clean_log_table(spark: SparkSession, data_dir: str) -> str:
    """Bring the clean (deduplicated) log up to date and return its path.

    The log is whatever ``fetch_log*.parquet`` matches in ``data_dir``, files or
    folders of files; new files that arrive there are picked up by the next run.
    """
    tb = Tables(spark, data_dir)
    table = tb.out("stream", "clean_log")
    stream = sfl.read_log_stream(spark, f"{tb.data_dir}/fetch_log*.parquet")
    sfl.dedup_log(stream, table, tb.out("stream", "_checkpoints", "clean_log"))
    return table


def fetch_log_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt once, appended by a restartable stream."""
    return spark.read.parquet(clean_log_table(spark, data_dir))


def fetch_outcomes_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly attempt counts by outcome, kept current as late rows arrive."""
    tb = Tables(spark, data_dir)
    clean = clean_log_table(spark, data_dir)
    table = tb.out("stream", "hourly_outcomes")
    sfl.hourly_outcomes(sfl.read_clean_stream(spark, clean), table, tb.out("stream", "_checkpoints", "hourly"))
    return keyed_table.read(spark, table)


def download_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's download state, upserted from the log stream."""
    tb = Tables(spark, data_dir)
    clean = clean_log_table(spark, data_dir)
    table = tb.out("stream", "download_state")
    sfl.download_state(sfl.read_clean_stream(spark, clean), table, tb.out("stream", "_checkpoints", "state"))
    return keyed_table.read(spark, table)


def rate_limit_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute windows in which the image host throttled a large share of attempts."""
    tb = Tables(spark, data_dir)
    clean = clean_log_table(spark, data_dir)
    counts = tb.out("stream", "throttle_counts")
    alerts = tb.out("stream", "throttle_alerts")
    sfl.throttle_alerts(
        sfl.read_clean_stream(spark, clean), counts, alerts, tb.out("stream", "_checkpoints", "throttle")
    )
    return spark.read.parquet(alerts)
