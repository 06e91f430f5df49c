"""Restart-safe output tables on plain Parquet that support append, replace and upsert.

A table is a directory of numbered segments, each written by one Spark job. A segment is committed once its
_SUCCESS marker exists, so partial writes are never read. Segments are never overwritten or deleted: a
`full` segment supersedes all earlier ones, a `delta` adds to them, and a `folded-N` segment is a compaction
of the preceding segments from number N onward. Only one writer per table is supported at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from restframe.paths import Folder
from restframe.plans.joins import lookup_join
from restframe.plans.reduce import MergeSpec

_SEGMENT_NAME_PATTERN = re.compile(r"[0-9]{10}-(full|folded-[0-9]{10}|delta(-.+)?)")
_MERGE_FILE = "_merge.json"
_MAX_SEGMENTS = 16


def _parse_segment_number(segment: str) -> int:
    return int(segment.partition("-")[0])


class Table:
    """A table that supports only appends and full replacement.

    Streams add one segment per micro-batch, so recent segments are compacted once their total size reaches
    that of the preceding segment. This keeps segment count and write amplification logarithmic in the
    table size. Compacted rows are sorted by `clustered_by` to enable data skipping on that column.
    """

    def __init__(self, spark: SparkSession, path: str, clustered_by: str | None = None):
        self.spark = spark
        self._clustered_by = clustered_by
        self._folder = Folder(spark, path)
        self.path = self._folder.uri
        self._schema = None

    def exists(self) -> bool:
        return any(map(self._is_committed, self._names()))

    def read(self) -> DataFrame:
        return self._scan(self.segments())

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and return the written rows, read back from storage.

        `label` is an idempotency key: if it is already committed, the existing rows are returned
        without evaluating or writing `df`. This makes micro-batch replays safe.
        """
        if label is None:
            return self._write(df, "delta")
        if (written_df := self.written_under(label)) is None:
            written_df = self._write(df, f"delta-{label}")
            self._fold_recent()
        return written_df

    def written_under(self, label: str) -> DataFrame | None:
        """Return the rows committed with `label`, or None if there is no such commit."""
        matching_segments = (
            name for name in self._names() if name.partition("-")[2] == f"delta-{label}"
        )
        committed_segments = list(filter(self._is_committed, matching_segments))
        return self._scan(committed_segments) if committed_segments else None

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with `df` and return the written rows, read back from storage."""
        return self._write(df, "full")

    def compact(self) -> None:
        """Compact all segments into one."""
        self.replace(self.read())

    def segments(self) -> list[str]:
        """Return the directory names of the active segments, oldest first.

        Other segments can be deleted once no reader is using them and no stream is waiting to be restarted.
        """
        active_segments, upper_bound = [], None
        for name in reversed(self._names()):
            if (upper_bound is None or name < upper_bound) and self._is_committed(name):
                active_segments.append(name)
                _, kind, *suffix_parts = name.split("-")
                if kind == "full":
                    break
                upper_bound = suffix_parts[0] if kind == "folded" else None
        return active_segments[::-1]

    def _fold_recent(self) -> None:
        if len(segments := self.segments()) <= _MAX_SEGMENTS:
            return
        sizes = [self._folder.size_of(name) for name in segments]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = self._combine(
            self._scan(segments[start_index:]), is_everything=start_index == 0
        )
        if self._clustered_by:
            df = df.repartitionByRange(self._clustered_by).sortWithinPartitions(
                self._clustered_by
            )
        self._write(
            df,
            (
                f"folded-{_parse_segment_number(segments[start_index - 1]) + 1:010d}"
                if start_index
                else "full"
            ),
        )

    def _combine(self, df: DataFrame, is_everything: bool) -> DataFrame:
        """Prepare rows from multiple segments to be written as one compacted segment."""
        return df if self._clustered_by else df.hint("rebalance")

    def _names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _SEGMENT_NAME_PATTERN.fullmatch(name)
        ]

    def _is_committed(self, name: str) -> bool:
        return self._folder.has(f"{name}/_SUCCESS")

    def _next_number(self) -> int:
        return max(map(_parse_segment_number, self._names()), default=0) + 1

    def _write(self, df: DataFrame, suffix: str) -> DataFrame:
        name = f"{self._next_number():010d}-{suffix}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{name}")
        self._schema = df.schema
        return self._scan([name])

    def _scan(self, segments: list[str]) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in segments))


class MergedTable(Table):
    """A merge-on-read table that combines rows per key using a `MergeSpec`, such as latest record or sum.

    An upsert writes only the incoming rows, regardless of table size. Segments are merged at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_spec: MergeSpec,
        clustered_by: str | None = None,
    ):
        super().__init__(spark, path, clustered_by)
        self.merge = merge_spec

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Return the merged rows, optionally filtering by `keys_df` and `predicate` before the merge.

        `predicate` is pushed down to the scan. If it matches one version of a key, it must match all later ones.
        """
        segments = self.segments()
        df = self._scan(segments)
        if predicate is not None:
            df = df.where(predicate)
        if keys_df is not None:
            df = lookup_join(df, keys_df, keys_df.columns, "left_semi").select(
                *df.columns
            )
        return self.merge(df) if len(segments) > 1 else df

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Merge `df` into the table and return the rows written by this call."""
        return self.append(self.merge(df), label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert rows whose keys are already unique, avoiding the shuffle in `upsert`."""
        if not self.exists():
            self._folder.write_text(_MERGE_FILE, json.dumps(asdict(self.merge)))
        written_df = super().append(df, label)
        if label is None:
            self._fold_recent()
        return written_df

    def _combine(self, df: DataFrame, is_everything: bool) -> DataFrame:
        return self.merge(df)


class KeyedTable(MergedTable):
    """A last-write-wins table with one row per key. Keys must be unique within each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        clustered_by: str | None = None,
    ):
        super().__init__(
            spark, path, MergeSpec(list(keys), highest=["_version"]), clustered_by
        )

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        return (
            super()
            .read(keys_df, predicate)
            .where("NOT _removed")
            .drop("_version", "_removed")
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, remove: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df` and delete the keys in `remove` in a single commit."""
        changes = df.withColumn("_removed", lit(False))
        if remove is not None:
            # Tombstones retain the clustering column so that filters on it also match them.
            tombstone_cols = [
                name
                for name in remove.columns
                if name in (*self.merge.keys, self._clustered_by)
            ]
            tombstones = remove.select(*tombstone_cols, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written_df = self.append(
            changes.withColumn("_version", lit(self._next_number())), label
        )
        return written_df.where("NOT _removed").drop("_version", "_removed")

    def compact(self) -> None:
        self.replace(super().read().where("NOT _removed"))

    def _combine(self, df: DataFrame, is_everything: bool) -> DataFrame:
        return self.merge(df).where("NOT _removed") if is_everything else self.merge(df)

    def replace_groups(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        label: str | None = None,
        predicate: Column | None = None,
    ) -> None:
        """Replace the rows of `read(keys_df, predicate)` with `df`. `keys_df` has a subset of the key columns."""
        stale_df = (
            self.read(keys_df, predicate).join(df, self.merge.keys, "left_anti")
            if self.exists()
            else None
        )
        self.upsert(df, label, remove=stale_df)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an output table, restoring its saved merge spec if it has one."""
    folder = Folder(spark, path)
    if not folder.has(_MERGE_FILE):
        return Table(spark, path)
    merge_spec = MergeSpec(**json.loads(folder.read_text(_MERGE_FILE)))
    return (
        KeyedTable(spark, path, merge_spec.keys)
        if "_version" in merge_spec.highest
        else MergedTable(spark, path, merge_spec)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent writes concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def publish(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Replace the named tables under `folder` and return the written DataFrames in argument order."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(Table(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)
