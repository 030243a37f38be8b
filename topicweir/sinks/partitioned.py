"""Write partitioned output without sorting rows by the partition column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A task that reaches this many partition values falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

# Default buffer sizes per Parquet file: one row group, plus a page and a dictionary per column.
# Spark neither tracks nor spills these buffers, so this budget is split across a task's open files.
_ROW_GROUP_BYTES, _PAGE_BYTES = 128 << 20, 1 << 20

_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    "parquet.block.size": str(_ROW_GROUP_BYTES // MAX_OPEN_FILES),
    "parquet.page.size": str(_PAGE_BYTES // MAX_OPEN_FILES),
    "parquet.dictionary.page.size": str(_PAGE_BYTES // MAX_OPEN_FILES),
}


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, which write each row directly to its partition's file.

    By default a task first sorts all its rows, full-width and uncompressed, and spills what does
    not fit in memory. The settings are session-wide, so pass a micro-batch's session, which no
    other query uses. Settings already configured on the session are not overridden.
    """
    unset_keys = [key for key in _WRITER_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _WRITER_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
