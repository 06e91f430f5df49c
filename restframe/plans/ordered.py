"""Skew-tolerant row numbers and running aggregates.

A standard window sorts each key in a single task. Here the rows are range-partitioned by key and sort order into
partitions of about equal size (`_slice`), so a hot key spans many of them. Each partition is processed independently
and then adjusted with a summary of the preceding partitions. A key has at most one summary row per partition.

Range boundaries are sampled, so the partitions are materialized before anything depends on them.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from restframe.functions.arrays import ColumnOrName
from restframe.plans.lineage import materialize


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that merges two nullable partial aggregates."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def highest(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum. For a struct that starts with the sort columns, this gives the previous row."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column per measure that aggregates the preceding rows with the same key, excluding the current row."""
    partitioned = materialize(_range_partition(rows, keys, order_by))
    summaries = (
        _filter_boundary_keys(partitioned, keys)
        .groupBy("_slice", *keys)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    preceding_partitions = _preceding_rows_window(keys, ["_slice"])
    prefix_struct = struct(
        *(
            measure.aggregate(name).over(preceding_partitions).alias(name)
            for name, measure in measures.items()
        )
    )
    # Only a partition's first key can start in an earlier partition, so at most one row per partition remains.
    prefix_aggregates = summaries.select(
        "_slice",
        *keys,
        when(count("*").over(preceding_partitions) > 0, prefix_struct).alias("_carry"),
    ).where("_carry IS NOT NULL")

    preceding_rows = _preceding_rows_window(["_slice", *keys], order_by)
    repartitioned = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_slice"
    )
    local_aggregates = repartitioned.withColumns(
        {
            name: measure.aggregate(measure.value).over(preceding_rows)
            for name, measure in measures.items()
        }
    )
    combined_cols = {
        name: measure.combine(col(name), col(f"_carry.{name}"))
        for name, measure in measures.items()
    }
    result = _join_partition_summaries(
        local_aggregates, broadcast(prefix_aggregates), keys
    ).withColumns(combined_cols)
    return result.select(*rows.columns, *measures)


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row index within each key, or a global index if `keys` is empty."""
    sorted_rows = _range_partition(rows, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = materialize(
        sorted_rows.withColumn("_row", monotonically_increasing_id())
    )
    summaries = partitioned.groupBy("_slice", *keys).agg(
        F.min("_row").alias("first"), count("*").alias("n")
    )
    offset = zeroifnull(
        F.sum("n").over(_preceding_rows_window(keys, ["_slice"]))
    ) - col("first")
    # Materialize for accurate size statistics, so a small offsets table is broadcast and the rows avoid another shuffle.
    offsets = materialize(summaries.select("_slice", *keys, offset.alias("_shift")))
    row_index = col("_row") + col("_shift")
    return _join_partition_summaries(partitioned, offsets, keys).select(
        *rows.columns, row_index.alias(name)
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )


def _filter_boundary_keys(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of each partition's first and last key, the only keys that can span partitions."""
    if not keys:
        return partitioned
    key = struct(*keys)
    bounds = partitioned.groupBy("_slice").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    return partitioned.join(broadcast(bounds), "_slice").where(
        (key == col("_first")) | (key == col("_last"))
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_summaries(
    partitioned: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {name: f"_summary_{name}" for name in ["_slice", *keys]}
    join_conditions = (
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return partitioned.join(
        summaries.withColumnsRenamed(aliases), reduce(and_, join_conditions), "left"
    )
