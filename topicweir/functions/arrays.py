"""Search sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_append, array_position, sort_array


def count_below(sorted_array: Column | str, value: Column) -> Column:
    """Count the elements less than ``value`` in a short, sorted array. Null input returns null.

    Unlike a search using higher-order functions, this supports whole-stage code generation.
    """
    return (
        array_position(sort_array(array_append(sorted_array, value)), value) - 1
    ).cast("int")
