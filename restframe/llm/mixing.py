"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources (a membership pattern) are interchangeable, so planning only needs
each pattern's total size. A min-cost flow allocates each pattern's tokens to its sources, with a cost that
increases as the pattern is repeated. Spark then samples the documents in seeded hash order.

Only per-pattern totals are collected to the driver, and document contents are never shuffled.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from restframe.llm.frames import null_safe_left_join, unique_column_name, workspace
from restframe.plans.lineage import materialize
from restframe.plans.ordered import total, with_preceding_aggregates
from restframe.plans.tasks import create_small_dataframe

Source = str | None
SourceCombination = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# The marginal cost of a token increases after each eighth of an epoch over a pattern.
STEPS_PER_EPOCH = 8


class Mix(NamedTuple):
    """Documents with their sampling results, and a per-`source` summary of `source_size`, `target` and `routed` size."""

    documents: DataFrame
    sources: DataFrame


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort source names by code point, with nulls last."""
    return sorted(sources, key=lambda source: (source is None, source or ""))


def allocate_capped_targets(
    caps: Mapping[Source, int], weights: Mapping[Source, float], budget: Fraction
) -> dict:
    """Allocate `budget` by weight, redistributing any excess over a source's cap to the other sources."""
    targets = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def route_tokens(
    sizes: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[SourceCombination, Counter]:
    """Allocate each pattern's tokens to its sources, filling as much quota as possible with minimal repetition.

    Solves a min-cost flow by successive shortest paths. The only cost is for consuming a pattern's tokens, and
    it is convex in the number of epochs. The shortest path therefore starts at the least used pattern that can
    still reach an unmet quota, rerouting other patterns' tokens between their sources if necessary.
    """
    flows = {pattern: Counter() for pattern in sizes}
    patterns_by_source = defaultdict(list)
    unmet = Counter(quotas)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    # Once a source cannot reach an unmet quota it never will, so later searches skip it.
    saturated: set[Source] = set()

    def find_augmenting_path(
        start: SourceCombination,
    ) -> list[tuple[SourceCombination, Source]]:
        """Return the path's forward edges. Each pattern after the first reroutes flow from the previous edge's source."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source not in visited and source not in saturated:
                    visited.add(source)
                    new_path = [*path, (pattern, source)]
                    if unmet[source] > 0:
                        return new_path
                    queue.extend(
                        (supplier, new_path)
                        for supplier in patterns_by_source[source]
                        if flows[supplier][source]
                    )
        saturated.update(visited)
        return []

    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for start, size in sizes.items():
            while (
                residual := size * step // STEPS_PER_EPOCH - flows[start].total()
            ) and (path := find_augmenting_path(start)):
                reverse_edges = [
                    (supplier, source) for (_, source), (supplier, _) in pairwise(path)
                ]
                amount = min(
                    residual,
                    unmet[path[-1][1]],
                    *(flows[supplier][source] for supplier, source in reverse_edges),
                )
                unmet[path[-1][1]] -= amount
                for supplier, source in path:
                    flows[supplier][source] += amount
                for supplier, source in reverse_edges:
                    flows[supplier][source] -= amount
    return flows


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mix:
    """Compute how many times to sample each document so that source sizes follow `weights`.

    `sources` is an array of a document's source names, and `size` is its token count. `weights` may be a
    function that takes all names in `sort_sources` order. The token budget is `share` of all tokens, and no
    document is sampled more than `max_epochs` times. Adds or replaces the columns `counts_as` (the source
    each copy is attributed to) and `copies` (the number of copies). Documents are never split, so a source
    can differ from its routed size by at most one document per pattern. Overlapping sources can leave the
    routed size below the target.

    Null is a valid source name. Documents with no sources, or with a null or non-positive size, are never
    sampled. Rows with the same `doc_id`, sources and size are sampled or skipped together. Raises
    `ValueError` if there are more than `max_patterns` distinct sets of sources.
    """
    spark = docs.sparkSession
    size = greatest(size.cast("bigint"), lit(0))
    pattern = sort_array(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    with workspace(spark) as keep:
        doc_sizes = materialize(
            docs.select("doc_id", pattern.alias("pattern"), size.alias("size"))
        )
        totals = (
            doc_sizes.groupBy("pattern")
            .sum("size")
            .orderBy("pattern")
            .take(max_patterns + 1)
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"the documents have more than {max_patterns} different sets of sources"
            )
        sizes = {tuple(names): n_tokens for names, n_tokens in totals}
        flows, summary = _plan_mix(sizes, weights, share, max_epochs)
        hashed_docs = doc_sizes.where("size > 0").withColumn(
            "draw", _sampling_hash(col("size"), seed)
        )
        ranges = keep(_assign_source_ranges(hashed_docs, sizes, flows))

    ranges_col = unique_column_name(docs, "stretches")
    size_col = unique_column_name(docs, "tokens")
    joined = null_safe_left_join(
        docs.withColumn(size_col, size),
        broadcast(ranges.toDF("pattern", ranges_col)),
        pattern=pattern,
    )
    assigned_sources = when(
        col(size_col) > 0,
        _sources_for_hash(col(ranges_col), _sampling_hash(col(size_col), seed)),
    )
    result = joined.withColumn("counts_as", coalesce(assigned_sources, array())).drop(
        ranges_col, size_col
    )
    schema = "source string, source_size bigint, target double, routed bigint"
    return Mix(
        result.withColumn("copies", F.size("counts_as")),
        create_small_dataframe(spark, summary, schema),
    )


def _plan_mix(
    sizes: dict[SourceCombination, int], weights: Weights, share: float, max_epochs: int
) -> tuple[dict, list[dict]]:
    source_sizes = Counter()
    for pattern, n_tokens in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, n_tokens))
    names = sort_sources(source_sizes)
    caps = {name: max_epochs * source_sizes[name] for name in names}
    budget = Fraction(share) * sum(sizes.values())
    targets = allocate_capped_targets(
        caps, weights(names) if callable(weights) else weights, budget
    )
    flows = route_tokens(
        sizes, {name: round(targets[name]) for name in names}, max_epochs
    )
    routed = Counter()
    for allocation in flows.values():
        routed.update(allocation)
    return flows, [
        {
            "source": name,
            "source_size": source_sizes[name],
            "target": float(targets[name]),
            "routed": routed[name],
        }
        for name in names
    ]


def _sampling_hash(size: Column, seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", size)


def _assign_source_ranges(
    hashed_docs: DataFrame,
    sizes: dict[SourceCombination, int],
    flows: dict[SourceCombination, Counter],
) -> DataFrame:
    """Compute the end of each source's sampling range within each pattern.

    A pattern's documents form a ring ordered by sampling hash (`draw`), and its sources are assigned
    consecutive ranges. A range ends after `laps` full epochs plus the documents up to `last_draw`.
    The last range may include one extra document, `filler`, that best fits the remaining token gap.
    """
    bounds = []
    for pattern, allocation in flows.items():
        position = 0
        for source in sort_sources(+allocation):
            position += allocation[source]
            epochs, remainder = divmod(position, sizes[pattern])
            is_last = position == allocation.total()
            bounds.append(
                {
                    "pattern": list(pattern),
                    "laps": epochs,
                    "rest": remainder,
                    "source": source,
                    "is_last": is_last,
                }
            )
    schema = (
        "pattern array<string>, laps int, rest bigint, source string, is_last boolean"
    )
    bounds = create_small_dataframe(hashed_docs.sparkSession, bounds, schema)

    hash_sizes = hashed_docs.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
    offsets = with_preceding_aggregates(
        hash_sizes, ["pattern"], ["draw"], before=total("size")
    ).join(broadcast(bounds), "pattern")
    in_range = "FILTER (WHERE before + size <= rest)"
    cutoff_aggs = expr(f"max(draw) {in_range} AS last_draw"), expr(
        f"rest - coalesce(sum(size) {in_range}, 0) AS gap"
    )
    cutoffs = materialize(offsets.groupBy(*bounds.columns).agg(*cutoff_aggs))
    past_cutoff = hash_sizes.join(broadcast(cutoffs), "pattern").where(
        "is_last AND (draw > last_draw) IS NOT FALSE"
    )
    best_fit = expr("min_by(draw, struct(abs(size - gap), draw)) AS filler")
    fillers = (
        past_cutoff.where("size < 2 * gap").groupBy("pattern", "is_last").agg(best_fit)
    )
    sorted_ranges = sort_array(
        collect_list(struct("laps", "rest", "last_draw", "filler", "source"))
    )
    return (
        cutoffs.join(fillers, ["pattern", "is_last"], "left")
        .groupBy("pattern")
        .agg(sorted_ranges.alias("stretches"))
    )


def _sources_for_hash(ranges: Column, doc_hash: Column) -> Column:
    """Return an array that repeats each source name once for every time its range covers `doc_hash`."""

    def count_copies_up_to(bound: Column) -> Column:
        in_partial_epoch = (doc_hash <= bound["last_draw"]) | (
            doc_hash == bound["filler"]
        )
        return zeroifnull(bound["laps"]) + zeroifnull(in_partial_epoch.cast("int"))

    def repeat_source(bound: Column, index: Column) -> Column:
        return array_repeat(
            bound["source"],
            count_copies_up_to(bound) - count_copies_up_to(get(ranges, index - 1)),
        )

    return flatten(transform(ranges, repeat_source))
