"""Row-level helpers for arrays, let bindings and tree traversal."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive expression.

    Catalyst inlines an expression into every filter it pushes through a projection, but never does so
    through a generator.
    """
    return explode(F.array(value))


def or_empty(array: ColumnOrName) -> Column:
    return coalesce(array, F.array())


def flat_map(array: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Apply `func` to each element and flatten the results. Null arrays are treated as empty."""
    return or_empty(flatten(array_compact(transform(array, func))))


def find_first(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(array, predicate), 0)


def single_or_null(array: Column) -> Column:
    """Return the array's element if it has exactly one, otherwise null."""
    return let(array, lambda elements: when(array_size(elements) == 1, elements[0]))


def unfold(
    roots: Column,
    get_children: Callable[[Column], Column],
    node_type: str,
    max_depth: Column,
) -> Column:
    """Collect `roots` and all their descendants in breadth-first order, within a single row.

    `get_children` returns a node's children as an array, or null for a leaf. `max_depth` is any upper bound
    on the depth of the trees.
    """
    level_type = f"array<struct<{node_type}>>"

    def append_next_level(levels: Column, _: Column) -> Column:
        current_level = element_at(levels, -1)
        next_level = flat_map(current_level, get_children).cast(level_type)
        return when(
            array_size(current_level) > 0, array_append(levels, next_level)
        ).otherwise(levels)

    initial_levels = F.array(or_empty(roots)).cast(f"array<{level_type}>")
    return flatten(
        aggregate(array_repeat(lit(0), max_depth), initial_levels, append_next_level)
    )
