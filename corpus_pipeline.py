"""Turn raw documents into token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
Every stage except the last preserves its input columns. Null text is treated as an empty string,
and empty input produces empty output. See the individual operators for other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from topicweir.llm.corpus import read_table, ensure_parallelism
from topicweir.llm.jobs import (
    build_standard_mix,
    tokenize_with_digests,
    train_quality_model,
)
from topicweir.llm.privacy.extraction import redact_personal_data
from topicweir.llm.quality.classifier import filter_by_quality
from topicweir.llm.simhash import drop_near_duplicates
from topicweir.session import build_session
from topicweir.sinks.tables import SnapshotTable
from topicweir.storage import ScratchSpace, resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labels in ``sf_dir``; keep all rows if unlabeled."""
    return filter_by_quality(
        ensure_parallelism(docs), train_quality_model(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest document ID."""
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=4, max_distance=4
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(ensure_parallelism(docs)).withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return build_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the IDs and decoded text."""
    return tokenize_with_digests(ensure_parallelism(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the saved token table.

    Each stage's output is materialized as Parquet, so losing an executor only reruns its tasks
    for one stage. Only the final output is retained, as a new version under ``output_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return SnapshotTable(resolve_output_folder(spark, output_dir)).replace(
            final_stage(spark, docs, sf_dir)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output_dir", help="where to store the token table")
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.data_dir, given.output_dir)
