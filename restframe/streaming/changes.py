"""Streaming jobs that poll change feeds and apply their changes to a mirror table."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    to_json,
    when,
    zeroifnull,
)

from restframe.functions import json_values as J
from restframe.functions import typed
from restframe.functions.arrays import with_pushdown_barrier
from restframe.operators import items
from restframe.operators.paging import (
    PAGE_KEYS,
    parse_accepted_pages,
    parse_valid_pages,
)
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.reduce import MergeSpec, max_row_per_key
from restframe.sources.descriptions import Method
from restframe.sources.pages import fetch_pages
from restframe.sources.store import KeyedTable, MergedTable, Table, run_concurrently
from restframe.sources.transport import Transport
from restframe.streaming.runner import Run, StreamJob, build_value_range_filter, start


def read_changes(
    feeds: DataFrame,
    method: Method,
    transport: Transport,
    run: Run,
    retries: int = 0,
    pages_per_poll: int | None = None,
) -> StreamJob:
    """Poll token-paginated feeds and append new entries to `changes`, using the API description's schema.

    `feeds` has columns (scan_id, method_id, uri, request_body). Each trigger polls every feed on the executors.
    Feed positions are stored in `positions` rather than in the stream's offsets, so the number of feeds is
    not limited. A feed's last page has no next token, so the position stays on that page and `taken`
    records the number of entries consumed. The next poll ingests only entries added since then.

    Only pages with new data and positions that changed are written, so an idle poll stores nothing.
    `pages_per_poll` limits how many pages are fetched and stored at a time. Polling runs once per trigger
    or, if no trigger interval is set, until all feeds have caught up.
    """
    spark = feeds.sparkSession
    pages_table = Table(spark, f"{run.output}/pages", clustered_by="page_token")
    changes_table = Table(spark, f"{run.output}/changes")
    positions_table = KeyedTable(spark, f"{run.output}/positions", ["scan_id"])
    initial_position = {"page_no": 0, "page_token": "", "taken": 0}

    def ingest_new_pages(label: str) -> DataFrame | None:
        if not positions_table.exists():
            initial_feeds = feeds.withColumns(
                {name: lit(value) for name, value in initial_position.items()}
            )
            fetched_pages = fetch_pages(
                initial_feeds, [method], transport, retries, pages_per_poll
            )
            return pages_table.append(fetched_pages.withColumn("taken", lit(0)), label)
        positions = materialize(
            feeds.join(positions_table.read(), "scan_id", "left").fillna(
                initial_position
            )
        )
        new_pages = materialize(
            _filter_new_pages(
                materialize(
                    fetch_pages(positions, [method], transport, retries, pages_per_poll)
                ),
                positions,
                method,
            )
        )
        deduplicated_pages = materialize(
            _drop_revisited_pages(
                new_pages,
                pages_table.read().where(
                    build_value_range_filter(new_pages, "page_token")
                ),
            )
        )
        return (
            None
            if deduplicated_pages.isEmpty()
            else pages_table.append(deduplicated_pages, label)
        )

    def poll_once(label: str) -> bool:
        """Poll the feeds once and return whether any has more pages to fetch."""
        if (stored_pages := pages_table.written_under(label)) is None and (
            stored_pages := ingest_new_pages(label)
        ) is None:
            return False
        raw_pages = stored_pages.select(
            *PAGE_KEYS, "page_no", "next_token", "taken", "is_good", "body"
        )
        accepted_pages = parse_accepted_pages(raw_pages, method.data_wrapper)
        entries = (
            items.explode_typed_entries(accepted_pages, method)
            .where("item_pos >= taken")
            .drop("page_token", "next_token", "taken")
        )
        next_positions = _compute_next_positions(accepted_pages, method)
        run_concurrently(
            spark,
            lambda: changes_table.append(entries, label),
            lambda: positions_table.upsert(next_positions, label),
        )
        return (
            pages_per_poll is not None
            and not stored_pages.where("next_token IS NOT NULL").isEmpty()
        )

    def poll_feeds(_: DataFrame, label: str) -> None:
        for poll_index in count():
            if not poll_once(f"{label}-{poll_index}") or run.interval:
                return

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(trigger_stream, run, changes_table, poll_feeds)


def _count_entries(method: Method) -> Column:
    return zeroifnull(array_size(J.elements("page", method.entries_field)))


def _filter_new_pages(
    fetched_pages: DataFrame, positions: DataFrame, method: Method
) -> DataFrame:
    """Add each page's consumed entry count (`taken`) and drop refetched last pages that have no new entries."""
    joined_df = lookup_join(
        fetched_pages,
        positions.select("scan_id", "page_no", "taken"),
        ["scan_id", "page_no"],
    )
    refetched_pages = parse_accepted_pages(
        joined_df.where("taken IS NOT NULL AND next_token IS NULL"), method.data_wrapper
    )
    idle_feeds = refetched_pages.where(_count_entries(method) <= col("taken")).select(
        "scan_id"
    )
    return (
        lookup_join(joined_df, idle_feeds, ["scan_id"], "left_anti")
        .fillna(0, ["taken"])
        .select(*fetched_pages.columns, "taken")
    )


def _drop_revisited_pages(
    fetched_pages: DataFrame, stored_pages: DataFrame
) -> DataFrame:
    """Drop pages whose token was already used at a lower page number, which indicates a pagination cycle."""
    first_visits = (
        stored_pages.where("is_good")
        .groupBy(*PAGE_KEYS)
        .agg(F.min("page_no").alias("first_visit"))
    )
    joined_df = fetched_pages.join(first_visits, PAGE_KEYS, "left")
    return joined_df.where("first_visit IS NULL OR first_visit = page_no").select(
        *fetched_pages.columns
    )


def _compute_next_positions(accepted_pages: DataFrame, method: Method) -> DataFrame:
    is_last_page = col("next_token").isNull()
    candidate_positions = accepted_pages.select(
        "scan_id",
        (col("page_no") + (~is_last_page).cast("int")).alias("page_no"),
        coalesce("next_token", "page_token").alias("page_token"),
        when(is_last_page, _count_entries(method)).otherwise(0).alias("taken"),
    )
    return max_row_per_key(candidate_positions, ["scan_id"], "page_no", "taken")


def mirror_changes(
    snapshot: DataFrame, pages: DataFrame, resource_schema: typed.Definition, run: Run
) -> StreamJob:
    """Load a snapshot (file_id, doc) into `mirror`, and merge a stream of change feed pages into it.

    Each row holds a file's `change_id`, its full `doc`, and a `file` column decoded with `resource_schema`.
    The highest change ID takes precedence. Deleted files are kept as tombstones with `removed` set, so a
    late-arriving older change cannot restore them.
    """
    typed_file = typed.decode(col("file"), resource_schema, {}).alias("file")
    changes = items.explode_array(parse_valid_pages(pages), "changes").select(
        J.string("item", "fileId").alias("file_id"),
        J.integer("item", "changeId").alias("change_id"),
        J.boolean("item", "removed").eqNullSafe(True).alias("removed"),
        *PAGE_KEYS,
        "item_pos",
        with_pushdown_barrier(J.get("item", "file")).alias("file"),
    )
    is_valid_change = (
        col("file_id").isNotNull()
        & col("change_id").isNotNull()
        & (col("removed") | J.is_object("file"))
    )
    updates = changes.where(is_valid_change).withColumns(
        {"doc": to_json("file"), "file": typed_file}
    )

    parsed_snapshot = snapshot.select(
        "file_id", "doc", with_pushdown_barrier(J.parse_object("doc")).alias("file")
    ).where("file IS NOT NULL")
    merge_spec = MergeSpec(
        ["file_id"], highest=["change_id", "removed", *PAGE_KEYS, "item_pos"]
    )
    ordering_dtypes = updates.select("change_id", *PAGE_KEYS, "item_pos").dtypes
    null_ordering_cols = (
        lit(None).cast(data_type).alias(name) for name, data_type in ordering_dtypes
    )
    mirror_table = MergedTable(pages.sparkSession, f"{run.output}/mirror", merge_spec)
    mirror_table.upsert(
        parsed_snapshot.select(
            "file_id",
            lit(False).alias("removed"),
            *null_ordering_cols,
            typed_file,
            "doc",
        ),
        "snapshot",
    )
    return start(updates, run, mirror_table, mirror_table.upsert)
