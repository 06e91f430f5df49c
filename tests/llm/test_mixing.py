from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from restframe.llm.mixing import STEPS_PER_EPOCH, mix_sources, route_tokens
from tests.support.tables import collect_sorted

PATTERNS = [("a", "b"), ("b", "c"), ("a",)]


@settings(deadline=None, database=None, max_examples=60)
@given(st.tuples(*[st.integers(0, 3)] * 3), st.tuples(*[st.integers(0, 4)] * 3))
def test_route_tokens_finds_min_cost_max_flow(sizes, quotas):
    sizes, quotas = dict(zip(PATTERNS, sizes)), dict(zip("abc", quotas))
    edges = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def compute_objective(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(
            outflow[pattern] > 2 * sizes[pattern] for pattern in sizes
        ) or not inflow <= Counter(quotas):
            return 1, 0
        tokens = (
            (position, sizes[pattern])
            for pattern in sizes
            for position in range(1, outflow[pattern] + 1)
        )
        return -sum(amounts), sum(
            -(-position * STEPS_PER_EPOCH // size) for position, size in tokens
        )

    flows = route_tokens(sizes, quotas, max_epochs=2)
    assert compute_objective(
        [flows[pattern][source] for pattern, source in edges]
    ) == min(map(compute_objective, product(range(5), repeat=5)))


def test_shared_documents_are_assigned_to_source_below_quota(spark):
    """'web' can meet its quota alone, so all documents it shares with 'code' should be assigned to 'code'."""
    sources_expr = """
        CASE WHEN id < 700 THEN array('web') WHEN id < 900 THEN array('web', 'code')
             WHEN id < 1000 THEN array('code') END"""
    docs_df = spark.range(1010).selectExpr(
        "id AS doc_id", f"{sources_expr} AS pattern", "10 AS tokens", "'x' AS copies"
    )

    def mix(df, seed=0):
        return mix_sources(
            df, col("pattern"), col("tokens"), {"web": 1, "code": 2}, seed=seed
        )

    mixed_df, plan_df = mix(docs_df)
    assert collect_sorted(plan_df, "source", "source_size", "routed") == [
        ("code", 3000, 6733),
        ("web", 9000, 3367),
    ]
    assignments = dict(collect_sorted(mixed_df, "doc_id", "counts_as"))
    source_counts = Counter(
        source for doc_sources in assignments.values() for source in doc_sources
    )
    assert source_counts == pytest.approx({"code": 673, "web": 337}, abs=1)
    assert {tuple(assignments[n]) for n in range(700, 1000)} <= {
        ("code",) * 2,
        ("code",) * 3,
    }
    assert {tuple(assignments[n]) for n in range(700)} == {
        (),
        ("web",),
    } and assignments[1005] == []
    assert (
        dict(
            collect_sorted(mix(docs_df.repartition(3)).documents, "doc_id", "counts_as")
        )
        == assignments
    )
    assert (
        dict(collect_sorted(mix(docs_df, seed=1).documents, "doc_id", "counts_as"))
        != assignments
    )


def test_fully_overlapping_sources_split_copies_evenly(spark):
    docs_df = spark.range(100).selectExpr("nullif(id, 0) AS doc_id")
    mixed_df, plan_df = mix_sources(
        docs_df, lit(["a", "b", "a"]), lit(1), {"a": 1, "b": 1}, share=2.5
    )
    assert Counter(
        source
        for doc_sources in collect_sorted(mixed_df, "counts_as")
        for source in doc_sources
    ) == {"a": 125, "b": 125}
    assert Counter(collect_sorted(mixed_df, "copies")) == {
        2: 50,
        3: 50,
    } and collect_sorted(plan_df, "target") == [125, 125]


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(
            spark.range(3).toDF("doc_id"), array("doc_id"), lit(1), {}, max_patterns=2
        )
