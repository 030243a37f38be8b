"""Skew-resistant joins to a lookup table of any size with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from topicweir.functions.measures import array_sum
from topicweir.storage import checkpoint

BROADCAST_LIMIT_KEY = "spark.topicweir.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Estimated size of a field in a hash table, excluding its variable-length content.
_FIELD_BYTES = 16


class LookupTable:
    """A checkpointed table with one row per join key and an estimated size.

    A join broadcasts the table if it fits in ``spark.topicweir.broadcastLimitBytes``. Otherwise it
    broadcasts the rows for as many hot keys as fit and uses a shuffle join for the other keys.
    In both cases, input rows with a hot key stay in their original partitions.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self.keys = list(keys)
        conf = table.sparkSession.conf
        self._limit = int(conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))
        row_bytes = sum(
            _estimate_size_bytes(col(field.name), field.dataType)
            for field in table.schema
        )
        self.n_rows, self.n_bytes = self.table.agg(
            count("*"), zeroifnull(F.sum(row_bytes))
        ).first()

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.n_bytes <= self._limit:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = LookupTable(self._busiest_keys(df), self.keys)
        if not hot_keys.n_rows:
            return df.join(self._hinted(), self.keys, how)
        hot_keys_df = hot_keys._hinted()
        hot_table = LookupTable(
            self.table.join(hot_keys_df, self.keys, "left_semi"), self.keys
        )._hinted()
        # Treat null keys as hot: they never match, but would all be shuffled to one task.
        is_hot_or_null = greatest(
            isnotnull("_is_hot"), *(isnull(key) for key in self.keys)
        )
        flagged = df.join(hot_keys_df, self.keys, "left")
        hot_joined = flagged.filter(is_hot_or_null).join(hot_table, self.keys, how)
        cold_joined = flagged.filter(~is_hot_or_null).join(
            self._hinted(), self.keys, how
        )
        return hot_joined.unionByName(cold_joined).drop("_is_hot")

    def _busiest_keys(self, df: DataFrame) -> DataFrame:
        """Return keys with over 1/n of ``df``, where n table rows fill half the broadcast limit."""
        max_keys = max(1, self._limit * self.n_rows // (2 * self.n_bytes))
        counts = checkpoint(df.groupBy(*self.keys).count())
        hot_keys = counts.filter(
            col("count") > counts.agg(F.sum("count") / max_keys).scalar()
        )
        return hot_keys.select(*self.keys, lit(True).alias("_is_hot"))

    def _hinted(self) -> DataFrame:
        return self.table.hint("broadcast" if self.n_bytes <= self._limit else "merge")


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per join key, using a :class:`LookupTable`."""
    return LookupTable(table, keys).join(df, how)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)).cast("bigint") + _FIELD_BYTES
    if isinstance(data_type, AtomicType):
        return lit(_FIELD_BYTES)
    if isinstance(data_type, ArrayType):
        return array_sum(
            transform(
                value, lambda item: _estimate_size_bytes(item, data_type.elementType)
            )
        )
    raise TypeError(
        f"a lookup table cannot hold a column of type {data_type.simpleString()}"
    )
