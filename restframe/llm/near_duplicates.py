"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each remaining document by every (coordinate, value) pair in its signature. Near duplicates share
   at least `min_matches` posting lists, so they still collide after dropping either document's
   `min_matches - 1` longest lists. Only this prefix of short lists is merged, and a pair's full match count
   comes from probing the two signatures; see Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
   for Approximate String Searches" (2008).
3. Verify pairs that reach `min_matches` against their full shingle sets, then compute connected components.

A cluster of near duplicates has quadratically many edges, but only a spanning tree is needed, so steps 2 and 3
run in rounds. The first round generates only a few candidates per document, and later rounds skip pairs that
are already connected. The candidate limit grows until every document's candidates have all been checked.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    shiftleft,
    sign,
    sort_array,
    struct,
    when,
    xxhash64,
)

from restframe.llm.components import connected_components
from restframe.llm.frames import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_texts,
    workspace,
)
from restframe.llm.ragged import (
    Texts,
    to_blobs,
    to_list_array,
    run_start_mask,
    from_blobs,
    position_in_run,
    concat_ranges,
    slice_by_size,
)
from restframe.llm.sketches import (
    Similarity,
    hashed_shingles,
    symmetric_difference_lower_bound,
    sketch_sets,
)
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.reduce import top_n_per_key

_INITIAL_CANDIDATE_LIMIT = 2
_CANDIDATE_LIMIT_GROWTH = 256
_PAIRS_PER_TASK = 50_000
_COMPARISON_BATCH_BYTES = 4 * 1024 * 1024


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the document's near-duplicate cluster, and `kept` marks the document
    with that id. Posting lists are compared in blocks of about `block_rows`, so no task loads a long list in full.

    A `text` that is null or has no words never matches. Rows with a null id never match either; they are kept
    with a null component. Rows that share an id are treated as one document, which matches if any of its
    texts does. Other columns are ignored.
    """
    texts = docs.select(
        col("text").cast("binary"), col("doc_id").cast("bigint").alias("node")
    )
    with workspace(docs.sparkSession) as keep:
        sketches = materialize(_compute_sketches(texts, similarity))
        distinct, duplicate_edges = _deduplicate_sketches(
            sketches.where("node IS NOT NULL AND size > 0")
        )
        labels = connected_components(
            duplicate_edges.union(
                _cluster_near_duplicates(distinct, texts, similarity, block_rows)
            )
        )
        component = coalesce("component", "node")
        return keep(
            sketches.select("node", "size")
            .join(broadcast_if_small(labels), "node", "left")
            .select(
                col("node").alias("doc_id"),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps. For duplicate ids, keep one row whose text sorts first."""
    id_counts = (
        find_near_duplicates(docs, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = materialize(id_counts.where("NOT kept OR count > 1"))
    unique = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "anti"
    ).to(docs.schema)
    duplicate_ids = affected.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique
    duplicate_rows = docs.join(duplicate_ids, "doc_id", "semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", struct("text")).alias("row")
    )
    return unique.unionByName(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[tuple]) -> Iterator[Columns]:
        for batch, nodes in batches:
            shingle_hashes, sizes = hashed_shingles(batch, similarity.shingle_words)
            sketches = sketch_sets(shingle_hashes, sizes[sizes > 0], similarity)
            offsets = np.arange(len(sketches.signatures) + 1) * similarity.coordinates
            tokens = to_list_array(sketches.signatures.view(np.int64).ravel(), offsets)
            columns = (
                to_blobs(sketches.digests),
                tokens,
                to_blobs(sketches.probes),
                sketches.parities.to_arrow(),
            )
            sketch_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            yield nodes, sizes, *(column.take(sketch_indices) for column in columns)

    schema = "node bigint, size bigint, digest binary, tokens array<bigint>, probe binary, parity binary"
    return map_texts(texts, sketch_batches, schema)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its smallest node, and edges from duplicates to that node."""
    sketch_aggs = (
        first(name).alias(name) for name in ("size", "tokens", "probe", "parity")
    )
    distinct = materialize(
        sketches.groupBy("digest").agg(F.min("node").alias("node"), *sketch_aggs)
    )
    canonical = distinct.selectExpr("digest", "node AS component")
    duplicates = lookup_join(
        sketches.select("digest", "node"), canonical, ["digest"], "inner"
    ).where("node != component")
    return distinct.drop("digest"), duplicates.select("node", "component")


def _cluster_near_duplicates(
    sketches: DataFrame, texts: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return (node, component) for each node in `sketches` that is connected to a smaller node."""
    singletons = materialize(_prefix_postings(sketches, similarity)).selectExpr(
        "*", "node AS component", "true AS seeking"
    )
    postings = initial_postings = materialize(
        _filter_active_postings(
            singletons, singletons.withColumn("n", lit(1)), block_rows
        )
    )
    labels = singletons.select("node", "component").limit(0)
    for round_no in count():
        limit = _INITIAL_CANDIDATE_LIMIT * _CANDIDATE_LIMIT_GROWTH**round_no
        tiles = _assign_tiles(postings, round_no > 0).join(
            sketches.drop("tokens"), "node"
        )
        candidates = materialize(_generate_candidates(tiles, similarity, limit + 1))
        should_verify = col("partner").isNotNull() & (col("place") <= limit)
        n_pairs, n_pending = candidates.agg(
            count_if(should_verify), count_if(~should_verify)
        ).first()
        if n_pairs:
            pairs = candidates.where(should_verify).select("node", "partner")
            labels = connected_components(
                labels.union(_verify_pairs(pairs, n_pairs, texts, similarity))
            )
        if not n_pending:
            return labels
        # Each node has at most one pending row: its first candidate over the limit, or the null placeholder.
        pending_nodes = broadcast_if_small(
            candidates.where(~should_verify).selectExpr("node", "true AS seeking")
        )
        labeled = initial_postings.select("token", "node").join(
            broadcast_if_small(labels), "node", "left"
        )
        states = labeled.join(pending_nodes, "node", "left").selectExpr(
            "token",
            "node",
            "coalesce(component, node) AS component",
            "seeking IS NOT NULL AS seeking",
        )
        component_counts = states.groupBy("token", "component").agg(
            F.count("*").alias("n"), F.max("seeking").alias("seeking")
        )
        postings = _filter_active_postings(states, component_counts, block_rows)


def _prefix_postings(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (token, node) postings that pass the size and prefix filters.

    Each node keeps the posting lists it shares with a node of similar size, except the `min_matches - 1` longest.
    Sizes are bucketed into bands wide enough that near duplicates fall in the same or adjacent bands.
    """
    band = (
        floor(log("size") / (math.log(100 / similarity.percent) + 1e-6))
        .cast("int")
        .alias("band")
    )
    postings = sketches.select("node", band, explode("tokens").alias("token"))
    token_window = Window.partitionBy("token")
    similar_size_count = F.sum("count").over(
        token_window.orderBy("band").rangeBetween(-1, 1)
    )
    band_counts = postings.groupBy("token", "band").count()
    list_stats = band_counts.withColumns(
        {"alike": similar_size_count, "count": F.sum("count").over(token_window)}
    )
    shared = lookup_join(
        postings, list_stats.where("alike > 1"), ["token", "band"], "inner"
    )
    ranked = shared.groupBy("node").agg(
        sort_array(collect_list(struct("count", "token"))).alias("lists")
    )
    prefix = F.slice(
        "lists.token", 1, greatest(F.size("lists") - similarity.min_matches + 1, lit(0))
    )
    return ranked.select(explode(prefix).alias("token"), "node")


def _filter_active_postings(
    postings: DataFrame, component_counts: DataFrame, block_rows: int
) -> DataFrame:
    """Keep postings from lists that can still produce an edge, and add each list's block counts.

    `component_counts` holds the number of postings per list and component as `n`. The largest component of a
    long list is recorded as `settled` and gets dedicated blocks.
    """
    largest = F.max(struct("n", "component")).alias("largest")
    list_stats = component_counts.groupBy("token").agg(
        F.sum("n").alias("length"), largest, F.max("seeking").alias("sought")
    )
    active_lists = list_stats.where("sought AND length > largest.n").selectExpr(
        "token",
        f"if(length > {block_rows}, largest.component, NULL) AS settled",
        f"ceil((length - largest.n) / {block_rows}) AS mixed_blocks",
        f"if(length > {block_rows}, ceil(largest.n / {block_rows}), 0) AS settled_blocks",
    )
    return lookup_join(postings, active_lists, ["token"], "inner")


def _assign_tiles(postings: DataFrame, across_blocks: bool) -> DataFrame:
    """Assign postings to tiles, which are pairs of blocks from the same posting list.

    With `across_blocks`, all blocks are paired unless both belong to the `settled` component. Otherwise, each
    block is paired only with itself, and postings from long lists are marked `deferred`.
    """
    is_settled = expr("component <=> settled")
    row_hash = xxhash64("token", "node")
    n_mixed = col("mixed_blocks")
    block = when(is_settled, n_mixed + pmod(row_hash, "settled_blocks")).otherwise(
        pmod(row_hash, n_mixed)
    )
    last_block = (
        when(is_settled, n_mixed).otherwise(n_mixed + col("settled_blocks")) - 1
    )
    paired_blocks = sequence(lit(0), last_block) if across_blocks else array(block)
    return postings.withColumns(
        {"block": block, "other": explode(paired_blocks)}
    ).select(
        *("token", "node", "component", "seeking"),
        (shiftleft(least("block", "other"), 32) + greatest("block", "other")).alias(
            "tile"
        ),
        sign(col("block") - col("other")).cast("tinyint").alias("side"),
        (col("settled").isNotNull() & lit(not across_blocks)).alias("deferred"),
    )


def _generate_candidates(
    tiles: DataFrame, similarity: Similarity, limit: int
) -> DataFrame:
    """Return each node's `limit` smallest candidates as `partner`, ranked by `place`. Null marks deferred comparisons."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, is_tile_start in _align_batches_to_tiles(batches):
            yield from _find_tile_candidates(rows, is_tile_start, similarity, limit)
            deferred = rows["node"].filter(rows["deferred"])
            yield deferred, pa.nulls(len(deferred))

    sorted_tiles = tiles.repartition("token", "tile").sortWithinPartitions(
        "token", "tile", "node"
    )
    candidates = map_batches(
        sorted_tiles, generate_pairs, "node bigint, partner bigint"
    ).distinct()
    return top_n_per_key(candidates, ["node"], [asc_nulls_last("partner")], limit)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no tile spans two batches. Yield each batch with a mask of the rows that start a tile."""
    buffered, is_tile_start = [], None
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        is_tile_start = run_start_mask(
            rows["token"].to_numpy(), rows["tile"].to_numpy()
        )
        if last_start := int(np.flatnonzero(is_tile_start)[-1]):
            yield rows[:last_start], is_tile_start[:last_start]
        buffered, is_tile_start = [rows[last_start:]], is_tile_start[last_start:]
    yield from ((rows, is_tile_start) for rows in buffered)


def _find_tile_candidates(
    rows: pa.RecordBatch, is_tile_start: np.ndarray, similarity: Similarity, limit: int
) -> Iterator[Columns]:
    """Pair each `seeking` node with the first `limit` preceding nodes in its tile that reach `min_matches`.

    Skips pairs that are already connected, or whose sizes or parities prove they are below the similarity threshold.
    """
    names = "node", "component", "side", "size", "seeking"
    node, component, side, size, is_pending = (
        rows[name].to_numpy(zero_copy_only=False) for name in names
    )
    probes = from_blobs(rows["probe"], np.uint8)
    parities = Texts.of(rows["parity"])
    min_matches = similarity.min_matches
    index = np.arange(len(rows))
    n_preceding = position_in_run(is_tile_start) * is_pending
    for chunk in slice_by_size(
        n_preceding * (parities.lengths + probes.shape[1]), _COMPARISON_BATCH_BYTES
    ):
        a = np.repeat(index[chunk], n_preceding[chunk])
        b = concat_ranges(index[chunk] - n_preceding[chunk], n_preceding[chunk])
        is_eligible = (component[a] != component[b]) & (side[a] == -side[b])
        a, b = _filter_arrays(
            is_eligible
            & similarity.allows(size[a] + size[b], np.abs(size[a] - size[b])),
            a,
            b,
        )
        collisions = (probes.take(a, axis=0) == probes.take(b, axis=0)).sum(
            axis=1, dtype=np.uint16
        )
        a, b = _filter_arrays(collisions >= min_matches, a, b)
        a, b = _filter_arrays(
            similarity.allows(
                size[a] + size[b], symmetric_difference_lower_bound(parities, a, b)
            ),
            a,
            b,
        )
        yield _filter_arrays(
            position_in_run(run_start_mask(a)) < limit, node[a], node[b]
        )


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [values[mask] for values in arrays]


def _verify_pairs(
    pairs: DataFrame, n_pairs: int, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose full, unhashed shingle sets meet the similarity threshold."""
    candidate_texts = texts.join(
        broadcast_if_small(pairs.selectExpr("explode(array(node, partner)) AS node")),
        "node",
        "semi",
    )
    partner_texts = candidate_texts.selectExpr(
        "node AS partner", "text AS partner_text"
    )
    text_pairs = lookup_join(
        pairs.join(candidate_texts, "node"), partner_texts, ["partner"], "inner"
    )
    # Repartition to avoid skew: most pairs in a cluster share one partner, and comparison is the expensive step.
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    repartitioned = text_pairs.repartition(
        max(math.ceil(n_pairs / _PAIRS_PER_TASK), parallelism)
    )
    return map_batches(
        repartitioned,
        partial(_verify_batches, similarity),
        "node bigint, component bigint",
    )


def _verify_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    get_shingles = lru_cache(maxsize=4)(similarity.shingles)
    for batch in batches:
        set_pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(batch["text"], batch["partner_text"])
        )
        is_similar = [
            bool(a)
            and similarity.allows(len(a) + len(b), len(a) + len(b) - 2 * len(a & b))
            for a, b in set_pairs
        ]
        yield batch.select(["node", "partner"]).filter(pa.array(is_similar)).columns
