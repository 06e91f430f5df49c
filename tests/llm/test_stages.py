"""Tests for the pipeline stages, each validated against the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from restframe.plans.lineage import materialize
from restframe.sources.tables import load
from tests.llm import made_up, plain

CLASHING_NAMES = (
    "score kept removed row copies counts_as label size node piece_ids".split()
)


def test_each_stage_produces_expected_output(spark, corpora, model_file):
    docs_df = load(spark, corpora["awkward"], "documents")
    input_df = docs_df.union(docs_df.limit(2)).union(
        docs_df.limit(1).withColumns({"doc_id": lit(None), "text": lit("no id")})
    )
    stage_dfs = [
        materialize(input_df.withColumns({name: lit(name) for name in CLASHING_NAMES}))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpora["awkward"])))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, trimmed, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )
    assert all(row[name] == name for row in mixed for name in CLASHING_NAMES)

    assert Counter(non_toxic) == Counter(
        row for row in raw if made_up.TOXIC_WORD not in (row.text or "")
    )

    groups = plain.near_duplicate_groups(
        {row.doc_id: row.text for row in non_toxic if row.doc_id is not None}, width=5
    )
    representative_ids = {None} | {group for _, group in groups.values()}
    assert (
        Counter(deduplicated)
        == Counter({row for row in non_toxic if row.doc_id in representative_ids})
        != Counter(set(non_toxic))
    )

    rows_with_spans = zip(
        deduplicated, plain.find_repeated_spans([row.text for row in deduplicated], 200)
    )
    expected_texts = {
        row.doc_id: remaining.decode(errors="ignore") if spans else row.text
        for row, (spans, remaining) in rows_with_spans
        if remaining.strip() or not spans
    }
    assert (
        {row.doc_id: row.text for row in trimmed}
        == expected_texts
        != {row.doc_id: row.text for row in deduplicated}
    )
    assert all(row.n_chars == len(row.text) for row in set(trimmed) - set(deduplicated))

    rows_by_source = plain.group_by_key(trimmed, "source")
    sizes = {
        name: [len(plain.words(row.text)) for row in source_rows]
        for name, source_rows in rows_by_source.items()
    }
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) == 3
    for name, target in plain.compute_mix_targets(
        {name: sum(doc_sizes) for name, doc_sizes in sizes.items()}
    ).items():
        n_sampled_words = sum(
            len(plain.words(row.text)) for row in mixed if row.source == name
        )
        assert abs(n_sampled_words - target) <= max(sizes[name]) / 2 + 1

    model = SentencePieceProcessor(model_file=model_file)
    decoded = Counter((row.doc_id, model.decode(row.piece_ids)) for row in tokenized)
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize(("folder", "has_rows"), [("given", True), ("empty", False)])
def test_pipeline_end_to_end(spark, corpora, folder, has_rows):
    result_df = corpus_pipeline.run(spark, corpora[folder])
    assert result_df.isEmpty() != has_rows and result_df.where("NOT lossless").isEmpty()
