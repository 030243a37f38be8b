"""Operations on consumer group offset commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from topicweir.functions.records import SOURCE_COLUMNS

GROUP_SOURCE_KEY = ("group_name", *SOURCE_COLUMNS)
COMMIT_ORDER = ("committed_at", "commit_id")


def sortable_commit_struct() -> Column:
    """Return a commit as a struct that sorts in commit order, so the maximum is the latest."""
    return struct(*COMMIT_ORDER, "committed_offset")


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` per group and source, or null if it has expired."""
    latest_offset = F.max(sortable_commit_struct())["committed_offset"]
    return commits.groupBy(*GROUP_SOURCE_KEY).agg(
        latest_offset.alias("committed_offset")
    )
