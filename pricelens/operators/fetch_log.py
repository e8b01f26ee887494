"""Aggregations over the image-fetch log, shared by the batch and streaming jobs.

A log row is one HTTP attempt.  Rows delivered twice are exact copies with the
same ``attempt_id``; every job counts an attempt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = [
    "attempt_id", "sample_id", "url", "attempt", "status", "content_type", "bytes", "elapsed_ms",
    "fetched_at", "logged_at", "worker", "error",
]


def is_success(status: Column | None = None, content_type: Column | None = None) -> Column:
    """HTTP 200 carrying an image (an HTML page with status 200 is a failure)."""
    status = F.col("status") if status is None else status
    content_type = F.col("content_type") if content_type is None else content_type
    return F.coalesce((status == 200) & F.lower(content_type).startswith("image/"), F.lit(False))


def dedup(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["attempt_id"])


def outcome_aggs() -> list[Column]:
    """Per-product outcome columns over deduplicated attempts."""
    latest = F.struct(F.col("attempt"), F.col("fetched_at"), F.col("attempt_id"))
    return [
        F.count("*").cast("bigint").alias("attempts"),
        F.bool_or(is_success()).alias("succeeded"),
        F.max_by(F.col("status"), latest).alias("last_status"),
        F.count_if(F.col("status") == 429).cast("bigint").alias("rate_limited"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ]


def outcomes_by_product(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("sample_id").agg(*outcome_aggs())


def window_counts() -> list[Column]:
    status = F.col("status")
    return [
        F.count("*").cast("bigint").alias("attempts"),
        F.count_if(is_success()).cast("bigint").alias("successes"),
        F.count_if(status == 429).cast("bigint").alias("rate_limited"),
        F.count_if(status.isNull()).cast("bigint").alias("no_response"),
    ]


def hourly_outcomes(attempts: DataFrame) -> DataFrame:
    """Attempts by outcome per one-hour tumbling window of event time (UTC-aligned)."""
    agg = attempts.groupBy(F.window("fetched_at", "1 hour")).agg(*window_counts())
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "attempts",
        "successes",
        "rate_limited",
        "no_response",
        (F.col("attempts") - F.col("successes")).alias("failures"),
    )


def throttle_windows(attempts: DataFrame) -> DataFrame:
    """Attempts and HTTP 429 replies per ten-minute tumbling window."""
    agg = attempts.groupBy(F.window("fetched_at", "10 minutes")).agg(
        F.count("*").cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == 429).cast("bigint").alias("throttled"),
    )
    return agg.select(F.col("window.start").alias("window_start"), "attempts", "throttled")


def alerts(windows: DataFrame, min_attempts: int = 20, min_share: float = 0.10) -> DataFrame:
    share = F.col("throttled") / F.col("attempts")
    return windows.where((F.col("attempts") >= min_attempts) & (share > min_share)).select(
        "window_start", "attempts", "throttled", share.alias("share")
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
