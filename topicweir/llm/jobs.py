"""Jobs that run each operator on a directory of tables, with production corpus settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from topicweir.llm.bpe.codec import round_trip
from topicweir.llm.bpe.vocabulary import Vocabulary
from topicweir.llm.corpus import is_held_out, read_table, ensure_parallelism
from topicweir.llm.licenses.scan import scan_licenses
from topicweir.llm.mixing import SourceMix
from topicweir.llm.privacy.extraction import find_personal_data
from topicweir.llm.privacy.rules import RULE_KINDS
from topicweir.llm.quality.classifier import (
    QualityModel,
    score_quality,
    train_classifier,
    join_labels,
)
from topicweir.llm.scoring.likelihood import score_likelihood
from topicweir.llm.search.blocks import filter_finite_vectors
from topicweir.llm.search.exact import exact_top_k, quantise
from topicweir.llm.search.forest import approximate_top_k
from topicweir.llm.simhash import find_near_duplicate_groups
from topicweir.llm.warc.pages import archive_pages, list_pages
from topicweir.storage import checkpoint, resolve_output_folder

# Fold counts for the quality classifier and the language models. One fold is held out for testing.
QUALITY_FOLDS = 3
LIKELIHOOD_FOLDS = 5


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(QUALITY_FOLDS))
    return train_classifier(join_labels(_documents(spark, data_dir), labels, "quality"))


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus size, assigning source weights 5, 2 and 1 round-robin."""
    return SourceMix(documents, weights=(5, 2, 1), volume=1.5, max_copies=2)


def tokenize_with_digests(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each text, adding SHA-256 digests to verify copies of the token table."""
    tokenized_df = round_trip(
        documents.select("doc_id", "text"), Vocabulary.load(tokenizer_file)
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized_df.select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those held out from training."""
    scored_df = score_quality(
        _documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select("doc_id", is_held_out(QUALITY_FOLDS), "score", "predicted")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by integer inner product for every 100th embedding."""
    vectors = checkpoint(
        quantise(filter_finite_vectors(read_table(spark, data_dir, "embeddings")), 1024)
    )
    return exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and code length under models trained on the corpus."""
    scored_df = score_likelihood(
        _documents(spark, data_dir), ~is_held_out(LIKELIHOOD_FOLDS)
    )
    flagged_df = scored_df.withColumn("is_training", ~col("is_training"))
    return flagged_df.withColumnRenamed("is_training", "held_out")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the standard mix."""
    return build_standard_mix(
        ensure_parallelism(read_table(spark, data_dir, "documents"))
    ).allocation()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans and count the rule-based matches by kind."""

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    def count_rule_spans(kind: str) -> Column:
        return _size(F.filter(rule_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_with_digests(_documents(spark, data_dir), tokenizer_file).drop(
        "token_ids"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences matched by name or by template."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter("matches", lambda match: match["is_name"])
    return scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size(name_matches).alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = checkpoint(
        filter_finite_vectors(read_table(spark, data_dir, "embeddings"))
    )
    return approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and list each page's record."""
    output_uri = resolve_output_folder(spark, output_dir).uri()
    archive_pages(ensure_parallelism(read_table(spark, data_dir, "pages")), output_uri)
    return list_pages(spark, output_uri)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _size(column: Column | str) -> Column:
    return size(column).cast("bigint")
