"""Load distribution across sources. A hot partition becomes a hot grouping key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    row_number,
    struct,
    zeroifnull,
)

from topicweir.functions.records import SOURCE_COLUMNS, is_countable
from topicweir.functions.time import MINUTE, SECOND, bucket_start
from topicweir.operators.counting import count_records
from topicweir.operators.windows import count_windows
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint

TOP_SOURCES = 10


def measure_skew(partitions: DataFrame, records: DataFrame) -> DataFrame:
    """Return each non-empty catalog topic's busiest partition and max-to-mean record count ratio."""
    partition_counts = partitions.join(
        count_records(records, SOURCE_COLUMNS, "n"), list(SOURCE_COLUMNS), "left"
    )
    busiest_partition = F.min(struct(-zeroifnull("n"), "partition_no"))["partition_no"]
    return (
        partition_counts.groupBy("topic")
        .agg(
            count("*").alias("n_partitions"),
            count_if(isnull("n")).alias("n_empty"),
            F.sum("n").alias("n_records"),
            busiest_partition.alias("busiest_partition"),
            (F.max("n") / (F.sum("n") / count("*"))).alias("skew_ratio"),
        )
        .dropna(subset="n_records")
    )


def rank_sources(records: DataFrame, top: int = TOP_SOURCES) -> DataFrame:
    """Return the ``top`` sources per create-time minute, with peak per-second count and share."""
    minute_counts = checkpoint(
        count_windows(records, SECOND)
        .groupBy(
            bucket_start("window_start", MINUTE).alias("minute_start"), "source_key"
        )
        .agg(
            F.sum("n_elements").alias("n_elements"),
            F.max("n_elements").alias("peak_second"),
        )
    )
    minute_totals = minute_counts.groupBy("minute_start").agg(
        F.sum("n_elements").alias("n_total")
    )
    rank_window = Window.partitionBy("minute_start").orderBy(
        desc("n_elements"), "source_key"
    )
    # Spark applies the rank limit within each task first, so it avoids shuffling a whole minute.
    return (
        minute_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .join(minute_totals, "minute_start")
        .withColumn("share", col("n_elements") / col("n_total"))
        .select(
            "minute_start", "place", "source_key", "n_elements", "peak_second", "share"
        )
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the record count skew across each topic's partitions."""
    archive = Archive(spark, data_dir)
    return measure_skew(archive.partitions(), archive.records())


def top_sources_per_minute(
    spark: SparkSession, data_dir: str, top: int = TOP_SOURCES
) -> DataFrame:
    """Rank the busiest sources in each minute, with their peak per-second record count."""
    return rank_sources(Archive(spark, data_dir).records().filter(is_countable()), top)
