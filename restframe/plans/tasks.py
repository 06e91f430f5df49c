"""Helpers that run Python generators over rows on the executors, using Arrow batches for input and output.

Use these for the few steps that column expressions cannot handle, such as calling a service or following pointers.
Rows are streamed, so no group has to fit in memory. They are converted to Python objects about a megabyte at a time,
regardless of Spark's batch size, and results are returned in batches of about a megabyte too.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import restframe

Record = dict[str, Any]

_BATCH_ROWS = 8192
_BATCH_BYTES = 1024 * 1024

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(restframe)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition. Structs and maps are passed as dicts.

    Missing output fields are set to null, and fields not in the schema are ignored.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    variable_width_cols = [
        field.name for field in arrow_schema if field.type in (pa.string(), pa.binary())
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in _iter_records(batch.to_struct_array())
        )
        for results in _batch_records(transform(records), variable_width_cols):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_rows(
    df: DataFrame, transform: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply `transform` to each row and flatten the results."""
    return map_partitions(
        df,
        lambda records: (result for record in records for result in transform(record)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Group rows by `keys` and apply `transform` to each group, sorted by `order_by`."""

    def process_groups(records: Iterator[Record]) -> Iterator[Record]:
        for _, group in groupby(records, itemgetter(*keys)):
            yield from transform(group)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def create_small_dataframe(
    spark: SparkSession, records: list[Record], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the planner, so joins can broadcast it and avoid a shuffle."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
    )


def columns_to_ddl(df: DataFrame, *names: str) -> str:
    """Return the DDL string for the given columns, for use in an output schema."""
    return ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in names
    )


def _iter_records(rows: pa.StructArray) -> Iterator[Record]:
    """Lazily convert Arrow rows to dicts. Recursive halving keeps slices small even when row sizes are skewed."""
    if len(rows) > 1 and rows.nbytes > _BATCH_BYTES:
        middle = len(rows) // 2
        yield from _iter_records(rows[:middle])
        yield from _iter_records(rows[middle:])
    else:
        yield from _to_python(rows)


def _to_python(column: pa.Array) -> list:
    """Convert an Arrow array like `to_pylist`, but column by column, which is over ten times faster."""
    if not len(column):
        return []
    if column.null_count:
        non_null_values = iter(_to_python(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _to_python(column.is_valid())
        ]
    if pa.types.is_struct(column.type):
        names = column.type.names
        return [
            dict(zip(names, values))
            for values in zip(*map(_to_python, column.flatten()))
        ]
    if pa.types.is_map(column.type):
        child_slice, spans = _element_spans(column)
        pairs = list(
            zip(
                _to_python(column.keys[child_slice]),
                _to_python(column.items[child_slice]),
            )
        )
        return [dict(pairs[start:end]) for start, end in spans]
    if pa.types.is_list(column.type):
        child_slice, spans = _element_spans(column)
        values = _to_python(column.values[child_slice])
        return [values[start:end] for start, end in spans]
    return column.to_numpy(zero_copy_only=False).tolist()


def _element_spans(column: pa.ListArray) -> tuple[slice, Iterator[tuple[int, int]]]:
    """Return the slice of the child array that `column` uses, and each row's (start, end) offsets within it.

    A sliced Arrow array still shares the full child array of the original.
    """
    offsets = column.offsets.to_numpy()
    return slice(offsets[0], offsets[-1]), pairwise((offsets - offsets[0]).tolist())


def _batch_records(
    records: Iterable[Record], variable_width_cols: Sequence[str]
) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        for name in variable_width_cols:
            size += len(record.get(name) or "")
        if len(batch) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
