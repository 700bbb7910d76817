"""Column expressions for building and slicing arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from casewright.functions import ColumnOrName


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it multiple times."""
    return transform(array(value), lambda x: body(x))[0]


def empty_array(element_type: str = "string") -> Column:
    """Return an empty array of the given element type."""
    return array().cast(f"array<{element_type}>")


def size_or_zero(values: ColumnOrName) -> Column:
    """Return the array size, or 0 if the array is null."""
    return coalesce(array_size(values), lit(0))


def collect_ordered(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``, preserving nulls."""
    sort_keys = [
        as_column(key).alias(f"key{index}") for index, key in enumerate(order_by)
    ]
    element = struct(*sort_keys, as_column(value).alias("value"))
    return sort_array(collect_list(element if where is None else when(where, element)))[
        "value"
    ]


def distinct_by(values: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array by key, keeping first occurrences in order. Uses sorting for efficiency on large arrays."""

    def add_key_and_index(value: Column, index: Column) -> Column:
        return struct(
            key(value).alias("key"),
            struct(index.alias("index"), value.alias("value")).alias("member"),
        )

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: (i == 0)
            | ~x["key"].eqNullSafe(get(sorted_entries, i - 1)["key"]),
        )

    return sort_array(
        let(sort_array(transform(values, add_key_and_index)), keep_first_per_key)[
            "member"
        ]
    )["value"]


def count_leading_true(flags: Column) -> Column:
    """Count the true elements before the first false in a boolean array."""
    return (array_position(array_append(flags, False), False) - 1).cast("int")


def paginate(
    values: ColumnOrName, offset: Column | int = 0, limit: Column | int | None = None
) -> Column:
    """Skip ``offset`` elements and return up to ``limit``. A null ``limit`` returns all remaining elements."""
    size = array_size(values)
    return F.slice(values, least(lit(offset), size) + 1, least(lit(limit), size))
