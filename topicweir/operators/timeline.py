"""Look up timestamps in a set of reference timestamps, such as poll times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from topicweir.functions.arrays import count_below
from topicweir.functions.measures import max_measure, total
from topicweir.functions.time import floor_div
from topicweir.operators.joins import LookupTable
from topicweir.operators.ordered import with_running_aggregates

# Buckets span ten seconds, and are widened if their number would exceed _MAX_BUCKETS.
_BUCKET_MICROS = 10_000_000
_MAX_BUCKETS = 1 << 18


class Timeline:
    """A bucketed index of the non-null timestamps in a column. Duplicates are allowed.

    The time range is split into equal-width buckets, each storing its own timestamps and the next
    one after it. A lookup is an equi-join on the bucket plus a search of a few entries, regardless
    of the total number of timestamps. Looking up a null timestamp returns null.
    """

    def __init__(self, df: DataFrame, time_col: str):
        timestamps = df.select(unix_micros(time_col).alias("instant")).dropna()
        min_micros, max_micros = timestamps.agg(
            F.min("instant"), F.max("instant")
        ).first()
        self._first = min_micros or 0
        self._end = (max_micros or 0) + 1
        self._width = max(_BUCKET_MICROS, (self._end - self._first) // _MAX_BUCKETS + 1)

        # Add a sentinel with a null instant to handle lookups after the last timestamp.
        boundaries = (
            timestamps.union(df.sparkSession.range(0, 1, 1, 1).select(lit(None)))
            .groupBy(coalesce("instant", lit(self._end)).alias("mark"), "instant")
            .count()
            .withColumn("time", timestamp_micros("mark"))
        )
        preceding_measures = {
            "n_before": total("count"),
            "previous": max_measure("mark"),
        }
        entry = struct(
            "mark", "instant", "previous", zeroifnull("n_before").alias("n_before")
        )
        bucket_ids = sequence(self._bucket(col("previous")), self._bucket(col("mark")))
        self._buckets = LookupTable(
            with_running_aggregates(
                boundaries, [], ["time"], inclusive=False, **preceding_measures
            )
            .select(explode(bucket_ids).alias("_bucket"), entry.alias("place"))
            .groupBy("_bucket")
            .agg(sort_array(collect_list("place")).alias("_places")),
            ["_bucket"],
        )

    def first_from(self, df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add the first indexed timestamp at or after ``time_col``, or null if there is none."""
        return self._place(df, time_col, output_col, "instant").withColumn(
            output_col, timestamp_micros(output_col)
        )

    def last_before(self, df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add the last indexed timestamp strictly before ``time_col``, or null if there is none."""
        return self._place(df, time_col, output_col, "previous").withColumn(
            output_col, timestamp_micros(output_col)
        )

    def count_before(self, df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add the number of indexed timestamps strictly before ``time_col``."""
        return self._place(df, time_col, output_col, "n_before")

    def _place(
        self, df: DataFrame, time_col: str, output_col: str, field: str
    ) -> DataFrame:
        micros = unix_micros(time_col)
        entry = get("_places", count_below("_places.mark", self._clamped(micros)))
        joined = self._buckets.join(
            df.withColumn("_bucket", self._bucket(micros)), "left"
        )
        result = joined.withColumn(output_col, when(isnotnull(time_col), entry[field]))
        return result.drop("_bucket", "_places")

    def _clamped(self, micros: Column) -> Column:
        return least(greatest(micros, lit(self._first)), lit(self._end))

    def _bucket(self, micros: Column) -> Column:
        return floor_div(self._clamped(micros), self._width)
