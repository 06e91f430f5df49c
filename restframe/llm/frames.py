"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import restframe
from restframe.llm.ragged import Texts, slice_by_size
from restframe.plans.lineage import pin_scope, new_scratch_dir

Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text passed to numpy at a time, small enough for its temporary arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024
# Per-row overhead added to the text size, to bound the row count in a slice of very short texts.
_ROW_BYTES = 128

# Row limit for broadcasting a table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(restframe)


def add_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Compute the columns in `schema` with an Arrow UDF, replacing existing columns with the same names.

    `compute` receives a slice of the first input as `Texts` and of the others as Arrow arrays, and returns one
    value per row for each output column. No other column of `rows` leaves the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            text, *other_columns = batch if isinstance(batch, tuple) else [batch]
            for chunk in _iter_slices(text, other_columns):
                yield _to_record_batch(compute(*chunk), arrow_schema).to_struct_array()

    result = arrow_udf(annotate_batches, spark_schema)(
        inputs[0].cast("binary"), *inputs[1:]
    )
    return rows.withColumns({name: result[name] for name in spark_schema.names})


def map_texts(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition in slices, with the first column as `Texts` and the rest as Arrow arrays."""

    def transform_texts(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return transform(
            chunk
            for batch in batches
            for chunk in _iter_slices(batch[0], batch.columns[1:])
        )

    return map_batches(rows, transform_texts, schema)


def map_batches(
    rows: DataFrame | GroupedData,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass the Arrow batches of each partition or group through `transform`, which yields lists of columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in transform(batches)
            if len(columns[0])
        )

    apply_fn = rows.applyInArrow if isinstance(rows, GroupedData) else rows.mapInArrow
    return apply_fn(transform_batches, spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_slices(text: pa.Array, other_columns: Sequence[pa.Array]) -> Iterator[tuple]:
    # Python workers are reused, and Arrow would otherwise hold memory from earlier batches until the worker exits.
    pa.default_memory_pool().release_unused()
    for row_slice in slice_by_size(
        pc.binary_length(text).fill_null(0).to_numpy() + _ROW_BYTES, SLICE_BYTES
    ):
        yield Texts.of(text[row_slice]), *(
            column[row_slice] for column in other_columns
        )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def null_safe_left_join(
    rows: DataFrame, table: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join `rows` to `table` on `join_keys` using null-safe equality, adding the non-key columns of `table`."""
    struct_name = unique_column_name(rows, "attached")
    right_struct = col(struct_name)
    conditions = [
        value.eqNullSafe(right_struct[key]) for key, value in join_keys.items()
    ]
    joined = rows.join(table.select(struct("*").alias(struct_name)), conditions, "left")
    return joined.withColumns(
        {
            column: right_struct[column]
            for column in table.columns
            if column not in join_keys
        }
    ).drop(struct_name)


def broadcast_if_small(table: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count the rows of a numeric table and add a broadcast hint if it is small; otherwise joining it shuffles.

    For rows containing arrays, `weight` gives the equivalent row count of each.
    """
    size = table.count() if weight is None else table.agg(F.sum(weight)).first()[0] or 0
    return broadcast(table) if size <= MAX_BROADCAST_ROWS else table


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes shuffle files after each step and releases pinned tables on exit.

    Yields a function that saves a result to the shared scratch directory so it can be read after the scope exits.
    """

    def save_result(rows: DataFrame) -> DataFrame:
        path = new_scratch_dir(spark, "result")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    # When scopes overlap, only the one that enabled shuffle cleanup disables it again.
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with pin_scope(spark):
            yield save_result
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
