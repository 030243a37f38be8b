"""Corpus table readers and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the default parallelism.

    Also sets the session's Arrow batch byte limit, unless already configured. Spark's default
    suits short rows, and an executor and its Python workers hold several copies of every batch.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def word_count() -> Column:
    """Count the words in ``text``."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, the one of ``n_folds`` that is excluded from training.

    The fold depends only on ``doc_id``, so it is stable across runs. Null ids are never held out.
    """
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(1).alias("held_out")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
