"""Tests for near-duplicate and repeated substring removal, with limits low enough to exercise skew handling."""

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from restframe.llm.components import connected_components
from restframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from restframe.llm.ragged import Texts
from restframe.llm.repeats import remove_repeats
from restframe.llm.sketches import (
    Similarity,
    hashed_shingles,
    symmetric_difference_lower_bound,
    sketch_sets,
)
from restframe.llm.suffix_arrays import lcp_array, find_repeated_windows, suffix_array
from tests.llm import plain
from tests.llm.made_up import apply_random_edits, prose
from tests.support.tables import collect_sorted

small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=90).map(bytes)
periodic_bytes = st.builds(
    lambda pattern, n_repeats: pattern[:5] * n_repeats,
    small_alphabet_bytes,
    st.integers(1, 30),
)


@settings(deadline=None, database=None)
@given(small_alphabet_bytes | periodic_bytes | st.binary(max_size=300))
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert lcp_array(np.frombuffer(data, np.uint8), order, 20).tolist() == [
        min(n, 20) for n in expected_lcp
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(small_alphabet_bytes | periodic_bytes, min_size=1, max_size=9),
    st.sampled_from([1, 100, 10_000]),
)
def test_repeated_windows_are_independent_of_shard_size(texts, shard_bytes):
    concatenated = b"".join(texts)
    starts = np.cumsum([0, *map(len, texts)])
    windows = {
        offset: concatenated[offset : offset + 9]
        for start, end in zip(starts, starts[1:])
        for offset in range(start, end - 8)
    }
    repeat_mask, distinct_offsets = find_repeated_windows(
        Texts.of(texts), 9, shard_bytes
    )
    values = list(windows.values())
    assert np.flatnonzero(repeat_mask).tolist() == [
        offset for offset, window in windows.items() if values.count(window) > 1
    ]
    assert [windows[offset] for offset in distinct_offsets] == sorted(set(values))


def test_remove_repeats_handles_skewed_passage_across_buckets(documents):
    common_passage = prose("common", 9)
    rng = random.Random(0)
    skewed_texts = [
        f"{prose(rng.randrange(90), 3)} {common_passage} {prose(n, 4)}"
        for n in range(150)
    ]
    texts = (
        skewed_texts
        + [prose(n + 1000, 20) for n in range(200)]
        + [prose("copy", 30)] * 100
        + ["na " * 30_000, None]
    )
    result_df = remove_repeats(
        documents(texts, kept=texts, spans=texts),
        length=48,
        bucket_bytes=12_000,
        shard_bytes=2000,
    )
    actual = [
        (list(map(tuple, spans)), remaining)
        for _, spans, remaining in collect_sorted(
            result_df, "doc_id", "removed", "kept"
        )
    ]
    assert actual == plain.find_repeated_spans(texts, 48)
    assert result_df.columns == ["doc_id", "text", "kept", "spans", "removed"]


def test_remove_repeats_handles_non_unique_ids_and_multibyte_characters(documents):
    texts = [
        "é0123456789ü",
        "©0123456789ö",
        "a whole row",
        "a whole row",
        "1234567",
        "1234567",
    ]
    docs_df = documents(texts).withColumn("doc_id", when(col("doc_id") > 1, 7))
    assert collect_sorted(remove_repeats(docs_df, length=8), "kept") == sorted(
        remaining for _, remaining in plain.find_repeated_spans(texts, 8)
    )
    assert (
        collect_sorted(remove_repeats(docs_df, length=8, whole_characters=True), "kept")
        == [b""] * 4 + [b"1234567"] * 2
    )


def test_sketches_estimate_jaccard_and_bound_symmetric_difference():
    texts = [
        prose(0, 260),
        apply_random_edits(prose(0, 260), 1, 12),
        prose(0, 250),
        prose(1, 20),
    ]
    shingle_sets = [plain.shingles(text, 2) for text in texts]
    config = Similarity(2, coordinates=256)
    sketches = sketch_sets(*hashed_shingles(Texts.of(texts), 2), config)
    bounds = symmetric_difference_lower_bound(
        sketches.parities, np.zeros(4, int), np.arange(4)
    )
    for other, signature, bound in zip(shingle_sets, sketches.signatures, bounds):
        jaccard = len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        assert (signature == sketches.signatures[0]).mean() == pytest.approx(
            jaccard, abs=0.08
        )
        assert (
            min(len(shingle_sets[0] ^ other) / 2, 40)
            <= bound
            <= len(shingle_sets[0] ^ other)
        )


def test_large_cluster_in_small_blocks_matches_brute_force(documents):
    cluster = [apply_random_edits(prose("family", 120), n, n % 11) for n in range(90)]
    chain = [
        " ".join(prose("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    boundary_cases = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts = cluster + chain + boundary_cases + [prose(n) for n in range(20)]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(texts), Similarity(shingle_words=2), block_rows=16
    )
    groups = {
        doc_id: (size, group)
        for doc_id, size, group in collect_sorted(
            result_df, "doc_id", "n_shingles", "component_id"
        )
    }
    assert groups == plain.near_duplicate_groups(dict(enumerate(texts)), 2)


def test_keeps_one_row_per_group_with_duplicate_input_rows(spark):
    rows = [
        (1, prose(0)),
        (1, prose(0)),
        (2, prose(0).upper()),
        (None, prose(0)),
        (3, None),
        (4, None),
        (5, "x"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr(
        "'n' AS node", "*", "'k' AS kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df.coalesce(1))
    assert deduplicated_df.dtypes == docs_df.dtypes and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [None, 1, 3, 4, 5]


def test_connected_components_merge_across_tasks(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((n, 500) for n in range(100, 160)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node bigint, component bigint"), links_per_task=50
    )
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(collect_sorted(result_df)) == {
        node: root for node, root in expected.items() if node != root
    }
    assert result_df.count() == len(dict(collect_sorted(result_df)))
