"""Tests for language identification, toxicity scoring, quality rules and the co-trained quality classifier."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from restframe.llm import measures
from restframe.llm.cotraining import cotrain_quality, score_quality
from restframe.llm.language import (
    LanguageModel,
    NetworkConfig,
    identify_language,
    train_language_model,
)
from restframe.llm.ragged import Texts
from restframe.llm.rules import (
    PROSE_RULES,
    Rule,
    apply_cascade,
    check_quality,
    estimate_rules,
)
from restframe.llm.toxicity import score_toxicity, train_toxicity
from restframe.llm.training import count_labels, sample_per_label, with_labels
from tests.llm import plain
from tests.llm.made_up import TOXIC_WORD, EDGE_CASE_TEXTS, prose, make_spam_text
from tests.support.tables import collect_sorted


def values_by_doc_id(df, column):
    return [value for _, value in collect_sorted(df, "doc_id", column)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_model = LanguageModel.untrained(
        ("a", "b", "c"), NetworkConfig(8, 2, (1, 3), 3), rng
    )
    model = LanguageModel(
        base_model.languages,
        base_model.shape,
        *(param.astype(np.float64) for param in base_model.parameters),
    )
    windows = rng.integers(257, size=(5, 10))
    labels = rng.integers(3, size=5)

    def compute_loss():
        probabilities = model._classify(model._convolve(windows)[1].max(axis=0))[1]
        return -np.log(probabilities[np.arange(5), labels]).mean()

    for parameter, gradient in zip(model.parameters, model.gradients(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        loss_before = compute_loss()
        parameter += perturbation
        assert (
            compute_loss() - loss_before
            == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
            and perturbation.any()
        )


def test_language_prediction_uses_full_text(documents):
    langs = ["aa", "bb"] * 10
    model = train_language_model(
        documents([prose(n, 40, lang) for n, lang in enumerate(langs)], lang=langs),
        steps=100,
    )
    texts = [f"{prose(1, 2000)} {prose(2, 6000, 'bb')}", "kalo", "kalo", "12", None]
    result_df = identify_language(
        documents(texts, score=list("vwxyz"), LANG_PRED=list("vwxyz")), model
    )
    assert (
        values_by_doc_id(result_df, "lang_pred") == ["bb", "aa", "aa", "und", "und"]
        and len(result_df.columns) == 4
    )


def test_classifiers_return_defaults_without_labeled_text(documents):
    docs_df = documents(["kalo", None], lang=[None, "aa"], label=[None, None])
    assert (
        collect_sorted(
            identify_language(docs_df, train_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
    assert (
        collect_sorted(score_toxicity(docs_df, train_toxicity(docs_df)), "score < 0.01")
        == [True] * 2
    )
    assert (
        collect_sorted(
            score_quality(docs_df, cotrain_quality(docs_df, ["lang"])), "score"
        )
        == [0.5] * 2
    )


def test_training_handles_all_duplicate_texts(spark):
    docs_df = spark.range(0, 600, 1, 2).selectExpr(
        "id AS doc_id", "int(id % 2) AS label", "'aa' AS lang"
    )
    docs_df = docs_df.withColumn("text", when(col("label") == 1, TOXIC_WORD))
    language_df = identify_language(
        docs_df, train_language_model(docs_df, max_rows=1, steps=2)
    )
    toxicity_df = score_toxicity(docs_df, train_toxicity(docs_df, max_rows_per_label=1))
    quality_df = score_quality(
        docs_df, cotrain_quality(docs_df, ["lang"], max_rows_per_label=1)
    )
    assert set(collect_sorted(language_df, "label", "lang_pred")) == {
        (0, "und"),
        (1, "aa"),
    }
    assert set(collect_sorted(toxicity_df, "label", "score > 0.5")) == {
        (0, False),
        (1, True),
    }
    assert set(collect_sorted(quality_df, "score")) == {0.5}


def test_detects_toxicity_at_end_of_long_clean_text(documents):
    texts = [f"{prose(n, 200)} {TOXIC_WORD if n % 3 == 0 else ''}" for n in range(90)]
    model = train_toxicity(
        documents(texts, label=[int(TOXIC_WORD in text) for text in texts])
    )
    long_text = prose("long", 30_000)
    eval_texts = [
        long_text,
        f"{long_text} {f'{TOXIC_WORD.upper()}! ' * 8}",
        f"({TOXIC_WORD})",
        "",
        None,
    ]
    scores = values_by_doc_id(
        score_toxicity(documents(eval_texts, score=list("vwxyz")), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [
        False,
        True,
        True,
        False,
        False,
    ] and scores[3] == scores[4]


def test_toxicity_training_scans_corpus_once(spark, documents):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents([TOXIC_WORD, prose(1), prose(2), None], label=[1, 0, None, 0])
    train_toxicity(docs_df.mapInArrow(count_rows, docs_df.schema))
    assert rows_read.value == 4


def test_label_join_does_not_drop_or_duplicate_documents(spark, documents):
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 1), (1, 7), (None, 1), (9, 1)], "doc_id bigint, toxic int"
    )
    docs_df = documents(["a", "b", "c"], label=[5, 5, 5], attached=list("xyz")).replace(
        2, None, "doc_id"
    )
    assert collect_sorted(
        with_labels(docs_df, labels_df, "toxic"), "attached", "label"
    ) == [("x", 1), ("y", None), ("z", None)]


def test_stratified_sample_respects_limit_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr(
        "int(id < 5) AS label", "xxhash64(least(id, 12000)) AS draw", "id"
    )
    sample = sample_per_label(df, count_labels(df), limit=100)
    label_counts = Counter(sample["label"].to_pylist())
    assert (
        label_counts[1] == 5
        and 50 < label_counts[0] <= 100
        and len(set(sample["draw"].to_pylist())) == len(sample)
    )


def test_measures_respect_document_boundaries():
    rng = np.random.default_rng(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choice(list("aab é#\n "), rng.integers(60))) for _ in range(300)
    ]
    for name in plain.basic_counts(""):
        assert getattr(measures, name)(Texts.of(texts)).tolist() == [
            plain.basic_counts(text)[name] for text in texts
        ]


def test_each_rule_rejects_matching_low_quality_text(documents):
    lines = [prose(n, 12) for n in range(6)]
    text_by_rule = {
        None: prose(0, 50),
        "too_short": prose(0, 49),
        "repeated_phrases": f"{prose(0, 30)} {prose(0, 30)}",
        "odd_word_length": " ".join(prose(n, 4).replace(" ", "") for n in range(60)),
        "symbols": prose(0).replace(" ", "# "),
        "shouting": prose(0).upper(),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "one_word_dominates": prose(0).replace(" ", " also "),
        "repeated_lines": "\n".join([prose(0), *["menu"] * 6]),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "\n".join(f"{line}…" for line in lines),
    }
    result_df = apply_cascade(
        documents(list(text_by_rule.values()), kept=list(text_by_rule)), PROSE_RULES
    )
    assert values_by_doc_id(result_df, "rejected_by") == list(text_by_rule)
    assert values_by_doc_id(result_df, "kept") == [
        name is None for name in text_by_rule
    ]


def test_rules_are_ordered_by_rejections_per_cost_and_short_circuit(documents):
    def slow_word_count(texts):
        np.sort(np.random.default_rng(0).random(2_000_000))
        return measures.n_words(texts)

    def guarded_word_count(texts):
        assert (measures.n_words(texts) >= 50).all()
        return measures.n_words(texts)

    cheap_rule = Rule("cheap", measures.n_words, least=50)
    rules = [
        replace(cheap_rule, name="useless", least=0),
        replace(cheap_rule, name="costly", measure=slow_word_count),
        cheap_rule,
    ]
    docs_df = documents([prose(n, n) for n in range(100)])
    estimates = [
        (estimate.rule.name, estimate.selectivity)
        for estimate in estimate_rules(docs_df, rules)
    ]
    assert estimates == [("cheap", 0.5), ("costly", 0.5), ("useless", 0)]
    assert values_by_doc_id(check_quality(docs_df, rules), "kept") == [
        n >= 50 for n in range(100)
    ]
    assert (
        apply_cascade(
            docs_df, [cheap_rule, Rule("guarded", guarded_word_count, most=90)]
        )
        .where("kept")
        .count()
        == 41
    )


def test_cotraining_propagates_pseudo_labels_between_views(documents):
    """Only 'news' and 'farm' documents are labeled. 'bazaar' texts resemble spam and 'library' texts resemble prose."""
    sources = ["news", "farm", "library", "bazaar"] * 90
    texts = [make_spam_text(n) if n % 2 else prose(n) for n in range(len(sources))]
    labels = [
        {"news": 1, "farm": 0}.get(source) if n < 280 else None
        for n, source in enumerate(sources)
    ]
    docs_df = documents(texts, source=sources, label=labels, score=sources)

    def train_and_score(rounds):
        model = cotrain_quality(docs_df, ["source"], rounds)
        return model, dict(
            score_quality(docs_df, model)
            .groupBy("source")
            .agg(avg("metadata_score"))
            .collect()
        )

    (_, before), (model, after) = train_and_score(rounds=0), train_and_score(rounds=2)
    assert before["library"] == pytest.approx(before["bazaar"])
    assert after["bazaar"] < 0.2 and after["library"] > 0.8
    assert all(model.taught[0])
