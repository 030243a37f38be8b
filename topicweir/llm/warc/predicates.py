"""Evaluate Spark's pushed-down filters against a record's header columns."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping

from pyspark.sql import datasource as filters
from pyspark.sql.datasource import Filter

_COMPARISONS = {
    filters.EqualTo: operator.eq,
    filters.GreaterThan: operator.gt,
    filters.GreaterThanOrEqual: operator.ge,
    filters.LessThan: operator.lt,
    filters.LessThanOrEqual: operator.le,
    filters.StringStartsWith: str.startswith,
    filters.StringEndsWith: str.endswith,
    filters.StringContains: operator.contains,
}
_SUPPORTED = (
    *_COMPARISONS,
    filters.IsNull,
    filters.IsNotNull,
    filters.EqualNullSafe,
    filters.In,
)


def is_supported(condition: Filter, columns: Collection[str]) -> bool:
    """Return whether :func:`evaluate` can handle ``condition`` using only the given columns."""
    if isinstance(condition, filters.Not):
        return is_supported(condition.child, columns)
    return (
        isinstance(condition, _SUPPORTED) and ".".join(condition.attribute) in columns
    )


def evaluate(condition: Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate ``condition`` on ``row`` with SQL three-valued logic, returning None for null."""
    if isinstance(condition, filters.Not):
        child_result = evaluate(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (filters.IsNull, filters.IsNotNull)):
        return (value is None) == isinstance(condition, filters.IsNull)
    if isinstance(condition, filters.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, filters.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
