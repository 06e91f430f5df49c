"""Exact substring deduplication of a corpus using suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Merging the suffix arrays
of every pair of shards would be quadratic in the corpus size, so the data is partitioned by content:

1. Each window of `length` bytes gets an anchor (minimizer), a shorter substring determined only by its
   content. Equal windows therefore have equal anchors. Consecutive windows with the same anchor form a passage.
2. A passage with a unique anchor cannot contain a duplicate. The rest are hashed into buckets by anchor.
3. Each task splits its bucket into shards, builds their suffix and LCP arrays, and merges the shards by
   binary search. Duplicates are always confirmed by comparing bytes.
4. A skewed anchor that is too frequent for one bucket is salted across several. Each bucket emits one copy of
   its distinct windows, which go through a second pass that uses the whole window as the anchor.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, lit, pmod, struct, xxhash64

from restframe.llm.frames import (
    Columns,
    add_computed_columns,
    null_safe_left_join,
    map_batches,
    map_texts,
    unique_column_name,
    workspace,
)
from restframe.llm.ragged import (
    GOLDEN_GAMMA,
    Spans,
    Texts,
    to_list_array,
    run_start_mask,
    hash_ranges,
    is_continuation,
    uint64_windows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
    find_true_runs,
)
from restframe.llm.suffix_arrays import MAX_SHARD_BYTES, find_repeated_windows
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize

_BLOCK_WINDOWS = 1 << 16
_COPY_BATCH_BYTES = 1 << 20
# On a large corpus, each task processes several buckets sequentially to avoid many small shuffle partitions.
_BUCKETS_PER_TASK = 16
# Composite key of a text: its document id, a hash of the document text, and its offset in the document.
_KEYS = ["doc_id", "digest", "origin"]


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    bucket_bytes: int = 4 * 1024 * 1024,
    shard_bytes: int = 512 * 1024,
) -> DataFrame:
    """Remove from each `text` every UTF-8 byte covered by a `length`-byte substring that occurs more than once.

    Adds `removed`, the maximal removed spans as (start, end) byte offsets, and `kept`, the remaining bytes,
    overwriting existing columns with those names. With `whole_characters`, spans expand to character boundaries.

    Matches never cross document boundaries, but may occur within one document and may overlap. All occurrences
    are removed, so duplicate rows lose their entire text if it is at least `length` bytes long. Null text is
    treated as empty, and `doc_id` may be null or non-unique. Each task holds about `bucket_bytes` of text in
    memory and sorts `shard_bytes` at a time.
    """
    if not (
        8 <= length <= MAX_SHARD_BYTES - _BLOCK_WINDOWS
        and shard_bytes <= MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"length must be 8 or more, and both it and shard_bytes well below {MAX_SHARD_BYTES}"
        )
    join_keys = {"doc_id": col("doc_id").cast("bigint"), "digest": xxhash64("text")}
    texts = docs.select("text", "doc_id").withColumns({**join_keys, "origin": lit(0)})
    spans_col = unique_column_name(docs, "spans")
    with workspace(docs.sparkSession) as keep:
        results = [
            _find_repeated_ranges(
                texts,
                length,
                max(length // 4, 8),
                bucket_bytes,
                shard_bytes,
                may_spread=True,
            )
        ]
        candidates = (
            results[0]
            .where("text IS NOT NULL")
            .select("text", *join_keys, col("start").alias("origin"))
        )
        if not candidates.isEmpty():
            results.append(
                _find_repeated_ranges(
                    candidates,
                    length,
                    length,
                    bucket_bytes,
                    shard_bytes,
                    may_spread=False,
                )
            )
        repeats = reduce(DataFrame.union, results).where("text IS NULL")
        spans_by_doc = keep(
            repeats.groupBy(*join_keys).agg(
                collect_set(struct("start", "end")).alias(spans_col)
            )
        )

    schema = "removed array<struct<start: int, end: int>>, kept binary"
    joined = null_safe_left_join(docs, spans_by_doc, **join_keys)
    return add_computed_columns(
        joined,
        [col("text"), col(spans_col)],
        partial(_remove_spans, whole_characters),
        schema,
    ).drop(spans_col)


def _find_repeated_ranges(
    texts: DataFrame,
    length: int,
    anchor_bytes: int,
    bucket_bytes: int,
    shard_bytes: int,
    may_spread: bool,
) -> DataFrame:
    """Return document byte ranges: confirmed duplicates if `text` is null, otherwise cross-bucket candidates."""
    schema = "doc_id bigint, digest bigint, origin int, start int, size int, anchor bigint, occurrences int"
    passages = materialize(
        map_texts(
            texts.select("text", *_KEYS),
            partial(_split_passages, length, anchor_bytes),
            schema,
        )
    )
    anchor_stats = passages.groupBy("anchor").agg(
        F.sum("occurrences").alias("n"), F.sum("size").alias("load")
    )
    shared_anchors = materialize(anchor_stats.where("n > 1").drop("n"))

    total_bytes = shared_anchors.agg(F.sum("load")).first()[0] or 1
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        min(math.ceil(total_bytes / shard_bytes), parallelism),
    )
    n_salts = ceil(col("load") / (bucket_bytes / 2)) if may_spread else lit(1)
    bucket = pmod(
        xxhash64("anchor", pmod(xxhash64(*_KEYS, "start"), n_salts)), n_buckets
    ).cast("int")
    routes = collect_set(
        struct("start", "size", bucket.alias("bucket"), (n_salts > 1).alias("spread"))
    )
    routes_by_text = materialize(
        lookup_join(passages, shared_anchors, ["anchor"], "inner")
        .groupBy(*_KEYS)
        .agg(routes.alias("routes"))
    )

    routed = null_safe_left_join(
        texts, routes_by_text, **{key: col(key) for key in _KEYS}
    ).where("routes IS NOT NULL")
    schema = "doc_id bigint, digest bigint, start int, bucket int, spread boolean, text binary"
    passage_texts = map_texts(
        routed.select("text", *_KEYS, "routes"), _copy_passages, schema
    )
    n_partitions = max(
        min(n_buckets, _BUCKETS_PER_TASK * parallelism), n_buckets // _BUCKETS_PER_TASK
    )
    bucketed = passage_texts.repartitionById(n_partitions, "bucket").groupBy("bucket")
    schema = "doc_id bigint, digest bigint, start int, end int, text binary"
    return materialize(
        map_batches(bucketed, partial(_search_bucket, length, shard_bytes), schema)
    )


def _split_passages(
    length: int, anchor_bytes: int, parts: Iterator[tuple]
) -> Iterator[Columns]:
    """Split texts into passages. Periodic text repeats its anchor, yielding one passage with many `occurrences`."""
    for texts, *keys in parts:
        for block_start in range(0, len(texts.data) - length + 1, _BLOCK_WINDOWS):
            windows = uint64_windows(
                texts.data[block_start : block_start + _BLOCK_WINDOWS + length - 1]
            )
            anchor_starts = _minimizer_positions(
                windows[: len(windows) - anchor_bytes], length - anchor_bytes + 1
            )
            is_start = run_start_mask(anchor_starts)
            boundaries = (
                np.append(texts.offsets, texts.offsets - length + 1) - block_start
            )
            is_start[
                boundaries[(boundaries >= 0) & (boundaries < len(anchor_starts))]
            ] = True
            starts = np.flatnonzero(is_start)
            ends = np.append(starts, len(anchor_starts))[1:] + length - 1
            text_indices = (
                np.searchsorted(texts.offsets, block_start + starts, "right") - 1
            )
            in_bounds = block_start + ends <= texts.offsets[text_indices + 1]
            starts, ends, text_indices = (
                starts[in_bounds],
                ends[in_bounds],
                text_indices[in_bounds],
            )

            anchors = hash_ranges(
                windows, anchor_starts[starts], anchor_starts[starts] + anchor_bytes
            ).view(np.int64)
            run_starts = np.flatnonzero(run_start_mask(anchors, text_indices))
            occurrences, text_indices = (
                np.diff(run_starts, append=len(anchors)),
                text_indices[run_starts],
            )
            offsets = block_start + starts[run_starts] - texts.offsets[text_indices]
            sizes = ends[run_starts + occurrences - 1] - starts[run_starts]
            yield *(key.take(text_indices) for key in keys), offsets, sizes, anchors[
                run_starts
            ], occurrences


def _minimizer_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of `width` values, taking the leftmost on ties."""
    minima = (values * GOLDEN_GAMMA).view(np.int64) & ~MAX_SHARD_BYTES | np.arange(
        len(values)
    )
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & MAX_SHARD_BYTES


def _copy_passages(parts: Iterator[tuple]) -> Iterator[Columns]:
    for texts, doc_ids, digests, origins, routes in parts:
        text_indices = lengths_to_segment_ids(routes.value_lengths().to_numpy())
        routes = routes.flatten()
        for chunk in slice_by_size(routes.field("size").to_numpy(), _COPY_BATCH_BYTES):
            starts, sizes, buckets, is_salted = routes[chunk].flatten()
            starts = starts.to_numpy()
            rows = text_indices[chunk]
            passages = _copy_byte_ranges(
                texts, texts.offsets[rows] + starts, sizes.to_numpy()
            )
            yield doc_ids.take(rows), digests.take(rows), origins.to_numpy()[
                rows
            ] + starts, buckets, is_salted, passages


def _copy_byte_ranges(texts: Texts, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return Texts(
        texts.data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    ).to_arrow()


def _search_bucket(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the duplicate ranges in a bucket, then the distinct windows of passages with a salted anchor."""
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)
    encoded = rows["text"].dictionary_encode()
    starts = rows["start"].to_numpy()
    passages = Texts.of(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy()
    repeated, distinct = find_repeated_windows(passages, length, shard_bytes)
    duplicate_ids = np.flatnonzero(np.bincount(passage_ids) > 1)
    repeated[
        concat_ranges(
            passages.offsets[duplicate_ids],
            passages.lengths[duplicate_ids] - length + 1,
        )
    ] = True

    def to_doc_ranges(
        runs: Spans, run_indices: np.ndarray | slice, row_indices: np.ndarray
    ) -> Columns:
        shift = starts[row_indices] - passages.offsets[passage_ids[row_indices]]
        range_starts = runs.starts[run_indices] + shift
        range_ends = runs.ends[run_indices] + length - 1 + shift
        return (
            rows["doc_id"].take(row_indices),
            rows["digest"].take(row_indices),
            range_starts,
            range_ends,
        )

    runs = find_true_runs(repeated, passages.offsets)
    counts = np.diff(runs.offsets)[passage_ids]
    yield *to_doc_ranges(
        runs,
        concat_ranges(runs.offsets[passage_ids], counts),
        lengths_to_segment_ids(counts),
    ), pa.nulls(counts.sum())

    first_rows = np.unique(passage_ids, return_index=True)[1]
    is_candidate = np.zeros_like(repeated)
    is_candidate[distinct] = True
    is_candidate &= np.repeat(
        rows["spread"].to_numpy(zero_copy_only=False)[first_rows], passages.lengths
    )
    runs = find_true_runs(is_candidate, passages.offsets)
    sizes = runs.ends - runs.starts + length - 1
    row_indices = first_rows[runs.owners]
    for chunk in slice_by_size(sizes, _COPY_BATCH_BYTES):
        yield *to_doc_ranges(runs, chunk, row_indices[chunk]), _copy_byte_ranges(
            passages, runs.starts[chunk], sizes[chunk]
        )


def _remove_spans(whole_characters: bool, texts: Texts, spans: pa.Array) -> Columns:
    """Remove the spans from each text, returning the merged spans and the remaining bytes."""
    text_starts = np.repeat(
        texts.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(text_starts + bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    is_removed = np.zeros(len(texts.data), bool)
    is_removed[concat_ranges(starts, ends - starts)] = True
    if whole_characters:
        continuation_mask = np.append(is_continuation(texts.data), False)
        continuation_mask[texts.offsets] = False
        continuations = np.flatnonzero(continuation_mask)
        while len(
            split_positions := continuations[
                is_removed[continuations] != is_removed[continuations - 1]
            ]
        ):
            is_removed[split_positions] = is_removed[split_positions - 1] = True

    runs = find_true_runs(is_removed, texts.offsets)
    text_starts = texts.offsets[runs.owners]
    removed = pa.StructArray.from_arrays(
        [runs.starts - text_starts, runs.ends - text_starts], ["start", "end"]
    )
    kept = Texts(
        texts.data[~is_removed],
        texts.offsets - lengths_to_offsets(runs.ends - runs.starts)[runs.offsets],
    )
    return to_list_array(removed, runs.offsets), kept.to_arrow()
