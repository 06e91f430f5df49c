"""Helpers for running streaming queries with exactly-once table writes."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from restframe.functions import times
from restframe.plans.lineage import pin_scope
from restframe.sources.store import Table


class Run(NamedTuple):
    """A stream's output directory (`output`), checkpoint location (`progress`) and trigger interval.

    Without an `interval` such as '30 seconds', the stream processes all available data and stops.
    """

    output: str
    progress: str
    interval: str | None = None


class StreamJob(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate and read its output table, which exists after the first micro-batch."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream_df: DataFrame,
    run: Run,
    table: Table,
    write_batch: Callable[[DataFrame, str], object],
) -> StreamJob:
    """Start a streaming query that calls `write_batch(batch_df, label)` for every micro-batch.

    When Spark replays an interrupted micro-batch, it gets the same label. Tables skip writes whose label is
    already committed, so `write_batch` only needs to forward the label to be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with pin_scope(batch_df.sparkSession):
            write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", run.progress
    )
    return StreamJob(writer.trigger(**trigger).start(), table)


def max_timestamp_literal(df: DataFrame, timestamp_col: str) -> Column:
    """Return the maximum of a timestamp column as a literal, which is null if `df` is empty."""
    return times.timestamp_literal(df.agg(F.max(timestamp_col)).first()[0])


def build_time_range_filter(
    batch_df: DataFrame, micros_col: str, margin_s: int = 0
) -> Column:
    """Build a filter on the batch's time range, using literal bounds to enable data skipping.

    `micros_col` holds epoch microseconds because Spark does not push down filters on TIMESTAMP_NTZ columns.
    """
    min_micros, max_micros = batch_df.agg(F.min(micros_col), F.max(micros_col)).first()
    return col(micros_col).between(
        lit(min_micros) - margin_s * 1_000_000, lit(max_micros) + margin_s * 1_000_000
    )


def build_value_range_filter(
    batch_df: DataFrame, col_name: str, num_ranges: int = 32
) -> Column:
    """Build a filter of up to `num_ranges` literal ranges covering the batch's values in `col_name`.

    On a table clustered by that column, scans can skip files and Parquet pages outside those ranges.
    """
    distinct_values = (
        batch_df.select(col_name).distinct().repartitionByRange(num_ranges, col_name)
    )
    bounds = (
        distinct_values.groupBy(spark_partition_id())
        .agg(F.min(col_name), F.max(col_name))
        .collect()
    )
    return reduce(
        or_, (col(col_name).between(low, high) for _, low, high in bounds), lit(False)
    )
