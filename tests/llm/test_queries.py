"""Tests for every corpus query against the provided, edge-case and empty corpora."""

import hashlib
import html
import math
import re
import zlib
from statistics import mean

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from restframe.llm import equivalent_sql
from restframe.llm.__main__ import main
from restframe.llm.queries import QUERIES
from tests.llm import made_up, plain
from tests.support.compare import assert_same_rows


def parametrize_corpora(operator):
    return pytest.mark.parametrize(
        ("operator", "corpus"), [(operator, "given"), (operator, "awkward")]
    )


@pytest.fixture
def rows(operator, corpus, outcome_of, table_of):
    """Return the query results, one row per document, joined with the document columns and labels."""
    results = outcome_of(operator, corpus)
    docs = {doc["doc_id"]: doc for doc in table_of(corpus, "documents")}
    labels = {label["doc_id"]: label for label in table_of(corpus, "labels")}
    assert sorted(row["doc_id"] for row in results) == sorted(docs)
    return [
        docs[row["doc_id"]] | labels.get(row["doc_id"], {}) | row for row in results
    ]


def hash_fold(row, n_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize("corpus", ["empty"])
@pytest.mark.parametrize("operator", [query.__name__ for query in QUERIES])
def test_empty_tables_return_no_rows(operator, corpus, outcome_of):
    assert outcome_of(operator, corpus) == []


@parametrize_corpora("document_languages")
def test_language_accuracy_on_held_out_rows(rows):
    for row in rows:
        assert row["held_out"] == (hash_fold(row, 4) == 2) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
    held_out = [
        row
        for row in rows
        if row["held_out"] and row["lang"] and len(set(plain.words(row["text"]))) > 10
    ]
    assert mean(row["lang_pred"] == row["lang"] for row in held_out) >= 0.95


@parametrize_corpora("rule_verdicts")
def test_counts_are_exact_and_rules_match_labels(rows):
    for row in rows:
        assert plain.basic_counts(row["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    eval_rows = [
        row for row in rows if not row["base_failed"] and row.get("quality") is not None
    ]
    assert mean(row["kept"] == row["quality"] for row in eval_rows) >= 0.99


@parametrize_corpora("near_duplicate_groups")
def test_near_duplicate_groups_match_brute_force(rows):
    expected = plain.near_duplicate_groups(
        {row["doc_id"]: row["text"] for row in rows}, width=2
    )
    assert {
        row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows
    } == expected
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    assert not all(row["kept"] for row in rows)


@parametrize_corpora("repeated_passages")
def test_repeated_passages_match_brute_force(rows):
    for row, (spans, remaining) in zip(
        rows, plain.find_repeated_spans([row["text"] for row in rows], 200)
    ):
        n_removed = sum(end - start for start, end in spans)
        expected = (
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        assert (
            row["n_bytes"],
            row["n_removed"],
            row["n_spans"],
            row["kept_sha256"],
        ) == expected
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in rows)


@parametrize_corpora("nearest_embeddings")
def test_nearest_neighbors_match_brute_force(operator, corpus, outcome_of, table_of):
    def is_valid(vector):
        return (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    vectors = {
        row["vec_id"]: row["embedding"]
        for row in table_of(corpus, "embeddings")
        if is_valid(row["embedding"])
    }
    rows_by_query = plain.group_by_key(
        sorted(outcome_of(operator, corpus), key=lambda row: row["rank"]), "query_id"
    )
    for dimension in set(map(len, vectors.values())):
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if len(vector) == dimension
        }
        for query_id, expected in plain.find_nearest_neighbors(
            candidates, [vec_id for vec_id in candidates if vec_id % 50 == 0], 5
        ).items():
            actual = rows_by_query.pop(query_id, [])
            assert [(row["rank"], row["vec_id"]) for row in actual] == list(
                enumerate(dict(expected), 1)
            )
            assert [row["score"] for row in actual] == pytest.approx(
                [score for _, score in expected], abs=1e-14
            )
    assert not rows_by_query


@parametrize_corpora("toxicity_scores")
def test_toxicity_recall_and_false_positive_rate_on_held_out_rows(rows):
    for row in rows:
        assert row["held_out"] == (hash_fold(row, 5) == 0) and 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.5)
    held_out = [row for row in rows if row["held_out"] and row.get("toxic") is not None]
    assert mean(row["predicted"] for row in held_out if row["toxic"]) >= 0.6
    assert mean(row["predicted"] for row in held_out if not row["toxic"]) <= 0.02


@parametrize_corpora("source_mix")
def test_source_totals_are_within_half_a_document_of_targets(rows):
    rows_by_source = plain.group_by_key(rows, "source")
    sizes = {
        name: sum(len(plain.words(row["text"])) for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in plain.compute_mix_targets(sizes).items():
        for row in rows_by_source[name]:
            assert (row["size"], row["source_size"]) == (
                len(plain.words(row["text"])),
                sizes[name],
            )
            assert row["target"] == pytest.approx(target) and row["taken"] in [
                n * row["size"] for n in range(4)
            ]
        max_doc_size = max(row["size"] for row in rows_by_source[name])
        assert (
            abs(sum(row["taken"] for row in rows_by_source[name]) - target)
            <= max_doc_size / 2 + 1
        )


@parametrize_corpora("page_texts")
def test_extracts_article_text_from_pages(operator, corpus, outcome_of, table_of):
    def get_expected_text(markup):
        if match := re.search("<article>(.*)</article>", markup, re.DOTALL):
            blocks = (
                " ".join(html.unescape(part).split())
                for part in re.split("<[^>]*>", match[1])
            )
            return "\n\n".join(filter(None, blocks))
        text_by_last_char = {
            "<": "<",
            "c": "a & b\n\nc",
            "p": "deep",
            ">": "\n\n".join("é" * 3000),
        }
        return text_by_last_char.get(markup[-1:], "")

    texts = {
        (page["page_id"], page["url"]): get_expected_text(page["html"] or "")
        for page in table_of(corpus, "pages")
    }
    expected = [(*page, text, len(text)) for page, text in texts.items()]
    assert sorted(
        tuple(row.values()) for row in outcome_of(operator, corpus)
    ) == sorted(expected)


@parametrize_corpora("quality_scores")
def test_quality_accuracy_on_held_out_rows(rows):
    assert all(
        0 <= row[name] <= 1
        for row in rows
        for name in ("score", "content_score", "metadata_score")
    )
    held_out = [
        row for row in rows if row["held_out"] and row.get("quality") is not None
    ]
    assert mean(row["kept"] == row["quality"] for row in held_out) >= 0.97


@parametrize_corpora("sampled_pieces")
def test_sentencepiece_decodes_sampled_pieces_to_original_text(rows, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    for row in rows:
        assert row["lossless"] and row["n_pieces"] == len(row["piece_ids"] or [])
        assert (
            None if row["piece_ids"] is None else model.decode(row["piece_ids"]) or ""
        ) == row["text"]


@pytest.mark.parametrize(("operator", "corpus"), [("toxicity_scores", "awkward")])
def test_only_edge_case_texts_with_toxic_word_are_flagged(rows):
    assert all(
        row["predicted"] == (made_up.TOXIC_WORD in (row["text"] or "")) for row in rows
    )


@pytest.mark.parametrize("corpus", ["given", "awkward"])
@pytest.mark.parametrize("operator", ["rule_verdicts", "near_duplicate_groups"])
def test_query_matches_equivalent_sql(operator, corpus, outcome_of, corpora):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpora[corpus]}/documents.parquet'"
        )
        expected = connection.sql(getattr(equivalent_sql, f"{operator.upper()}_SQL"))
        actual = outcome_of(operator, corpus)
        assert list(actual[0]) == list(expected.columns)
        assert_same_rows([row.values() for row in actual], expected.fetchall())


def test_cli_writes_query_result(spark, corpora, output, monkeypatch):
    monkeypatch.setattr("restframe.llm.__main__.build_session", lambda _: spark)
    main(["page_texts", "--data", corpora["awkward"], "--output", output])
    assert spark.read.parquet(output).count() == 40
