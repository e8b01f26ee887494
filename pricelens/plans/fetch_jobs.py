"""Batch jobs over the image-fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import assets as asset_ops
from pricelens.operators import fetch_log as fl
from pricelens.operators import stats
from pricelens.operators.assets import has_link
from pricelens.plans.context import Tables
from pricelens.session import cut_lineage
from pricelens.sources import append_table, keyed_table
from pricelens.sources import assets as store
from pricelens.sources.fetch import FETCH_SCHEMA, POLICY_PLAIN, Fetcher, FetchPolicy, fetch_assets


def fetch_outcomes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, success, last status and throttling per product."""
    log = fl.dedup(Tables(spark, data_dir).table("fetch_log"))
    return fl.outcomes_by_product(log)


def fetch_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads, successes, failures and success rate per catalog split (NULL: not in catalog)."""
    tb = Tables(spark, data_dir)
    outcomes = fl.outcomes_by_product(fl.dedup(tb.table("fetch_log")))
    splits = tb.products.select("sample_id", "split")
    per = outcomes.join(splits, "sample_id", "left").groupBy("split").agg(
        F.count("*").cast("bigint").alias("downloads"),
        F.count_if(F.col("succeeded")).cast("bigint").alias("successes"),
    )
    return per.select(
        "split",
        "downloads",
        "successes",
        (F.col("downloads") - F.col("successes")).alias("failures"),
        (F.col("successes") / F.col("downloads")).alias("success_rate"),
    )


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late log rows arrive, per UTC day of event time."""
    log = fl.dedup(Tables(spark, data_dir).table("fetch_log"))
    lag = (F.unix_micros("logged_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return (
        log.select(fl.utc_day(F.col("fetched_at")).alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(F.col("lag") > 3600).cast("bigint").alias("late_1h"),
            F.count_if(F.col("lag") > 86400).cast("bigint").alias("late_1d"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 attempt duration per response status (bounded memory)."""
    log = fl.dedup(Tables(spark, data_dir).table("fetch_log"))
    q = stats.approx_quantiles(F.col("elapsed_ms").cast("double"), [0.5, 0.95, 0.99], 10000)
    return log.groupBy("status").agg(F.count("*").cast("bigint").alias("attempts"), q.alias("q")).select(
        "status",
        "attempts",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def fetch_retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose last fetch may succeed if it is tried again: no response, too many requests or a server error."""
    log = fl.dedup(Tables(spark, data_dir).table("fetch_log"))
    last = F.max_by(F.struct("url", "status"), F.struct("fetched_at", "attempt", "attempt_id"))
    products = log.groupBy("sample_id").agg(last.alias("last"), F.count("*").alias("attempts"))
    return products.where(may_pass_again(F.col("last.status"))).select(
        "sample_id", "last.url", "attempts", F.col("last.status").alias("last_status")
    )


def may_pass_again(status: Column) -> Column:
    return status.isNull() | (status == 429) | status.between(500, 599)


def missing_image_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each product without a valid stored image has none: a bad file, no link, or where its download came to."""
    from pricelens.plans.asset_jobs import image_audit_log

    tb = Tables(spark, data_dir)
    files = image_audit_log(spark, data_dir).where("sample_id is not null").groupBy("split", "sample_id")
    stored = files.agg(F.bool_or(F.col("status") == "SUCCESS").alias("valid"))
    fetched = fetch_outcomes_by_product(spark, data_dir).select("sample_id", "succeeded", "last_status")
    missing = tb.products.join(stored, ["split", "sample_id"], "left").where("valid is null or not valid")
    cause = (
        F.when(F.col("valid").isNotNull(), "bad_file")
        .when(~has_link(F.col("image_link")), "no_link")
        .when(F.col("succeeded").isNull(), "not_fetched")
        .when(~F.col("succeeded"), "fetch_failed")
        .otherwise("not_matched")
    )
    return missing.join(fetched, "sample_id", "left").select("sample_id", "split", cause.alias("cause"), "last_status")


# ---------------------------------------------------------------- resumable image fetch

LINKS_PER_FILE = 250  # of the work list; the links of one file are fetched by one task
FILES_AT_ONCE = 64  # whose outcomes are committed together


def fetched_images(tb: Tables) -> DataFrame:
    """All committed fetch outcomes of this catalog (empty when nothing was fetched yet)."""
    current = append_table.read(tb.spark, tb.out("fetched_images"))
    if current is None:
        extra = {"fetched_at": F.current_timestamp(), "batch": F.lit("")}
        return tb.spark.createDataFrame([], FETCH_SCHEMA).withColumns(extra)
    return current


def latest_fetches(tb: Tables) -> DataFrame:
    """One row per product: its successful fetch if any, else its latest attempt."""
    rows = fetched_images(tb)
    best = F.max_by(F.struct(*[c for c in rows.columns if c not in ("sample_id", "split")]),
                    F.struct(F.col("ok"), F.col("fetched_at")))
    return rows.groupBy("sample_id", "split").agg(best.alias("r")).select("sample_id", "split", "r.*")


def work_off(tb: Tables, queue: str, policy: FetchPolicy, fetcher: Fetcher | None) -> int:
    """Fetch all links of the work list that no earlier run committed; return the number of batches.

    A checkpointed stream reads a few files of the list at a time and commits each batch's outcomes, so a stopped run goes on
    with the batch it was in.
    """
    table, batches = tb.out("fetched_images"), []

    def fetch(links: DataFrame, number: int) -> None:
        name = f"{queue}#{number}"
        batches.append(name)
        if fetched_images(tb).where(F.col("batch") == name).isEmpty():  # else the run stopped just after this batch
            fetched = fetch_assets(links, policy, fetcher)
            append_table.append(fetched.withColumns({"fetched_at": F.current_timestamp(), "batch": F.lit(name)}), table)

    links = tb.spark.readStream.schema("sample_id long, split string, image_link string")
    stream = links.option("maxFilesPerTrigger", FILES_AT_ONCE).parquet(queue).writeStream.foreachBatch(fetch)
    query = stream.option("checkpointLocation", f"{queue}_progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return len(batches)


def fetch_missing(tb: Tables, policy: FetchPolicy = POLICY_PLAIN, fetcher: Fetcher | None = None) -> DataFrame:
    """Fetch the link of every product without a stored file, and return the latest outcome of each product.

    Links are written to a work list of many small files first.  If an earlier run was stopped, its list is finished.
    Otherwise a new one is made of the products that were never fetched, or whose failure may have passed.
    """
    queue = tb.out("fetch_queue")
    if keyed_table.exists(tb.spark, queue) and work_off(tb, queue, policy, fetcher):
        return latest_fetches(tb)
    pending = asset_ops.pending(tb.products, store.list_assets(tb.table("image_files")))
    settled = latest_fetches(tb).where(F.col("ok") | ~may_pass_again(F.col("status"))).select("sample_id", "split")
    todo = cut_lineage(pending.join(settled, ["sample_id", "split"], "left_anti"))
    if links := todo.count():
        spread = todo.select("sample_id", "split", "image_link").repartition(-(-links // LINKS_PER_FILE), "sample_id")
        spread.write.mode("append").parquet(queue)
        work_off(tb, queue, policy, fetcher)
    return latest_fetches(tb)


def fetch_missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the image of every product with a link and no stored file; resumable, never twice."""
    return fetch_missing(Tables(spark, data_dir)).drop("content", "batch")
