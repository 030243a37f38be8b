"""Mergeable aggregates: applying the same function to partial results gives the final result."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit


class Measure(NamedTuple):
    """An aggregate function and the per-row expression it aggregates."""

    fold: Callable[[Column | str], Column]
    value: Column


def total(value: Column | str) -> Measure:
    return Measure(F.sum, _to_column(value))


def max_measure(value: Column | str) -> Measure:
    return Measure(F.max, _to_column(value))


def min_measure(value: Column | str) -> Measure:
    return Measure(F.min, _to_column(value))


def to_agg_columns(measures: Mapping[str, Measure]) -> list[Column]:
    """Convert measures to aggregate columns aliased by measure name."""
    return [
        measure.fold(measure.value).alias(name) for name, measure in measures.items()
    ]


def to_merge_measures(measures: Mapping[str, Measure]) -> dict[str, Measure]:
    """Return measures that merge the partial aggregates produced by :func:`to_agg_columns`."""
    return {
        name: Measure(measure.fold, col(name)) for name, measure in measures.items()
    }


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, treating a null array or element as 0."""
    zero = lit(0).cast("bigint")
    summed = aggregate(numbers, zero, lambda acc, x: acc + coalesce(x, zero))
    return coalesce(summed, zero)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
