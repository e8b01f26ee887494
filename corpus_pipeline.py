"""Prepare a text corpus for training, in stages that each keep their result as a table.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import stages
from pricelens.session import load_table, new_run_id, work_dir

STAGES = [
    ("identify languages", stages.keep_known_languages),
    ("group near copies", stages.keep_one_of_near_copies),
    ("find benchmark overlap", stages.drop_contaminated),
    ("redact personal data", stages.redact_personal_data),
    ("encode pieces", stages.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder before the next stage reads it."""
    docs = load_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus", new_run_id())
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
