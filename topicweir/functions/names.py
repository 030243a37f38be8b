"""Column expressions for topic names and glob patterns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, translate

# Kafka's topic name pattern, and the two reserved names that match it but are still rejected.
VALID_NAME_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"
RESERVED_NAMES = (".", "..")


def is_valid_name(name: Column) -> Column:
    return name.rlike(VALID_NAME_PATTERN) & ~name.isin(*RESERVED_NAMES)


def ascii_lower(name: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def glob_to_regex(pattern: Column | str) -> Column:
    """Convert a glob pattern to an anchored regex. Only ``*`` and ``?`` are wildcards.

    Segments between two ``*`` wildcards become atomic groups that match their first occurrence,
    which prevents catastrophic backtracking on patterns with many wildcards.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0")
    with_dots = replace(escaped, lit("?"), lit("."))
    atomic = regexp_replace(with_dots, r"\*([^*]*+)(?=\*)", "(?>.{0,}?$1)")
    return concat(lit(r"(?s)\A"), replace(atomic, lit("*"), lit(".*")), lit(r"\z"))
