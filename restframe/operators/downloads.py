"""Reassemble objects and find missing byte ranges from the chunks of ranged downloads.

`log` has the columns of the `download_log` table and may contain duplicate rows. Chunks may overlap,
conflict or leave gaps. Objects are processed in blocks, so they do not need to fit in a row or in memory.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    sha2,
    substring,
    when,
    zeroifnull,
)

from restframe.functions import text
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.ordered import highest, with_preceding_aggregates
from restframe.plans.reduce import max_row_per_key
from restframe.plans.tasks import Record, map_groups
from restframe.protocol import DEFAULT_CHUNK_BYTES

CONTENT_RANGE_PATTERN = r"(?:bytes )?([0-9]{1,18})-[0-9]+/([0-9]{1,18})"
BLOCK_BYTES = 8 * 1024 * 1024


def extract_chunks(log: DataFrame) -> DataFrame:
    """Return the replies that contain object data, with `first_byte`, `content` and the reported `total` size.

    A chunk's length is its actual payload length. A 416 for a zero-length object yields an empty chunk.
    """
    header = col("content_range")
    pattern = rf"\A{CONTENT_RANGE_PATTERN}\z"
    has_bytes = col("status").isin(200, 206) & (header.isNull() | header.rlike(pattern))
    is_empty_object = (col("status") == 416) & header.endswith("/0")
    content = coalesce(when(has_bytes, col("payload")), lit(b""))
    reported_size = coalesce(
        text.capture_long(header, pattern, 2), "content_length", octet_length(content)
    )
    return log.where(has_bytes | is_empty_object).select(
        "download_id",
        "step_no",
        zeroifnull(text.capture_long(header, pattern, 1)).alias("first_byte"),
        content.alias("content"),
        when(has_bytes, reported_size).otherwise(0).alias("total"),
        coalesce("content_location", "uri").alias("fetch_uri"),
    )


def range_header() -> Column:
    return text.join("bytes=", col("first_byte"), "-", col("last_byte"))


def range_id() -> Column:
    return concat_ws(" ", "download_id", range_header())


def get_downloaded_ranges(log: DataFrame) -> DataFrame:
    """Return the rows of `extract_chunks` with `content` replaced by an exclusive `end` offset."""
    return (
        extract_chunks(log)
        .withColumn("end", col("first_byte") + octet_length("content"))
        .drop("content")
    )


def get_latest_sizes(downloaded_ranges: DataFrame) -> DataFrame:
    """Return the latest `total` and `fetch_uri` per download from the output of `get_downloaded_ranges`."""
    return max_row_per_key(
        downloaded_ranges.drop("first_byte", "end"), ["download_id"], "step_no"
    ).drop("step_no")


def find_missing_ranges(
    log: DataFrame, max_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Return missing byte ranges of at most `max_bytes` each. The object size comes from the latest chunk."""
    downloaded_ranges = materialize(get_downloaded_ranges(log))
    missing_ranges = find_range_gaps(
        downloaded_ranges, get_latest_sizes(downloaded_ranges), max_bytes
    )
    return missing_ranges.select(
        "download_id",
        "first_byte",
        "last_byte",
        range_header().alias("range_header"),
        "fetch_uri",
    )


def find_range_gaps(
    downloaded_ranges: DataFrame, sizes: DataFrame, max_bytes: int
) -> DataFrame:
    """Return each uncovered range (first_byte, last_byte) below `total`, with the columns of `sizes`."""
    # A gap ends at the start of a downloaded range or at the end of the object.
    boundaries = (
        downloaded_ranges.where("end > first_byte")
        .select("download_id", "first_byte", "end")
        .union(sizes.select("download_id", "total", "total"))
    )
    starts = boundaries.groupBy("download_id", "first_byte").agg(
        F.max("end").alias("end")
    )
    coverage = with_preceding_aggregates(
        starts, ["download_id"], ["first_byte"], reach=highest("end")
    )
    after_gap = coverage.where("zeroifnull(reach) < first_byte")
    gaps = after_gap.selectExpr(
        "download_id", "zeroifnull(reach) AS gap_start", "first_byte AS gap_end"
    )
    clipped_gaps = lookup_join(gaps, sizes, ["download_id"], "inner").withColumn(
        "gap_end", least("gap_end", "total")
    )
    missing_ranges = clipped_gaps.where("gap_start < gap_end").withColumn(
        "first_byte", explode(sequence("gap_start", col("gap_end") - 1, lit(max_bytes)))
    )
    last_byte = least(col("first_byte") + max_bytes, "gap_end") - 1
    return missing_ranges.select(
        *sizes.columns, "first_byte", last_byte.alias("last_byte")
    )


def get_download_sizes(log: DataFrame) -> DataFrame:
    """Return each download's chunk count (`n_pieces`) and the `total_bytes` reported by its latest chunk."""
    steps = extract_chunks(log).select("download_id", "step_no", "total")
    return (
        steps.unionByName(log.select("download_id"), allowMissingColumns=True)
        .groupBy("download_id")
        .agg(
            count_distinct("step_no").alias("n_pieces"),
            max_by("total", "step_no").alias("total_bytes"),
        )
    )


def assemble_blocks(
    log: DataFrame, sizes: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Merge each download's chunks into blocks of `block_bytes`, with later steps overwriting earlier ones.

    Each block has `first_byte`, `content` and `covered` (the number of bytes covered by at least one chunk).
    """

    def merge_fragments(fragments: Iterator[Record]) -> Iterator[Record]:
        content, coverage_mask = bytearray(), bytearray()
        for fragment in fragments:
            start = fragment["offset"]
            end = fragment["offset"] + fragment["length"]
            for buffer, data in (
                (content, fragment["content"]),
                (coverage_mask, b"\x01" * fragment["length"]),
            ):
                buffer.extend(bytes(max(end - len(buffer), 0)))
                buffer[start:end] = data
        yield {**fragment, "content": bytes(content), "covered": coverage_mask.count(1)}

    chunks = lookup_join(
        extract_chunks(log),
        sizes.select("download_id", "total_bytes"),
        ["download_id"],
        "inner",
    )
    clipped_end = least(col("start") + octet_length("content"), "total_bytes")
    clipped_chunks = (
        chunks.withColumnRenamed("first_byte", "start")
        .withColumn("end", clipped_end)
        .where("start < end")
    )
    block_offsets = expr(
        f"sequence(start - start % {block_bytes}, end - 1, {block_bytes})"
    )
    start = greatest("start", "first_byte")
    end = least("end", col("first_byte") + block_bytes)
    fragments = clipped_chunks.withColumn("first_byte", explode(block_offsets)).select(
        "download_id",
        "first_byte",
        (start - col("first_byte")).alias("offset"),
        (end - start).alias("length"),
        "step_no",
        substring(
            "content", (start - col("start") + 1).cast("int"), (end - start).cast("int")
        ).alias("content"),
    )
    # Deduplicate repeated fetches of the same range before merging, keeping only the latest.
    block_keys = ["download_id", "first_byte"]
    latest_fragments = max_row_per_key(
        fragments, [*block_keys, "offset", "length"], "step_no"
    )
    output_schema = (
        "download_id bigint, first_byte bigint, content binary, covered bigint"
    )
    return map_groups(
        latest_fragments, block_keys, ["step_no"], merge_fragments, output_schema
    )


def compute_checksums(blocks: DataFrame) -> DataFrame:
    """Compute the `sha256` of complete objects from their blocks (download_id, total_bytes, first_byte, content).

    SHA-256 must be computed sequentially, so each multi-block object is streamed through a single task.
    """

    def hash_blocks(sorted_blocks: Iterator[Record]) -> Iterator[Record]:
        hasher = hashlib.sha256()
        for block in sorted_blocks:
            hasher.update(block["content"])
        yield {"download_id": block["download_id"], "sha256": hasher.hexdigest()}

    is_single_block = octet_length("content") == col("total_bytes")
    single_block_checksums = blocks.where(is_single_block).select(
        "download_id", sha2("content", 256).alias("sha256")
    )
    output_schema = "download_id bigint, sha256 string"
    return single_block_checksums.union(
        map_groups(
            blocks.where(~is_single_block),
            ["download_id"],
            ["first_byte"],
            hash_blocks,
            output_schema,
        )
    )
