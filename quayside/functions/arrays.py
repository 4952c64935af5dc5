"""Helpers for array column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    get,
    lit,
    shiftright,
    sort_array,
    split,
    transform,
)

_UNIT_SEPARATOR = "\x1f"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant, non-empty string array, sent to Spark as one literal rather than one per value."""
    return split(lit(_UNIT_SEPARATOR.join(values)), _UNIT_SEPARATOR)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def index_of(array: Column, value: Column | str) -> Column:
    """Return the zero-based index of the first `value`, or -1 if absent (for which `F.get` returns null)."""
    return (array_position(array, value) - 1).cast("int")


def count_occurrences(array: Column, value: Column | str) -> Column:
    """Count the occurrences of `value` in the array."""
    return array_size(array) - array_size(array_remove(array, value))


def drop_first(array: Column) -> Column:
    """Return the array without its first element."""
    return F.filter(array, lambda _, index: index > 0)


def array_median(numbers: Column) -> Column:
    """Return the median of a numeric array as a double."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = array_size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    return let(sort_array(numbers), median_of_sorted)
