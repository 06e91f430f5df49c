"""Queries that run each corpus operator on a directory of tables. Each takes (spark, data_dir).

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each stored as NAME.parquet.
"""

import os
from functools import reduce
from itertools import cycle
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    lit,
    regexp_count,
    zeroifnull,
)

from restframe.llm import measures, neighbours, pieces
from restframe.llm.cotraining import cotrain_quality, score_quality
from restframe.llm.extraction import extract_text
from restframe.llm.frames import null_safe_left_join
from restframe.llm.language import identify_language, train_language_model
from restframe.llm.mixing import Mix, mix_sources
from restframe.llm.near_duplicates import find_near_duplicates
from restframe.llm.repeats import remove_repeats
from restframe.llm.rules import BASE_RULES, check_quality
from restframe.llm.sketches import Similarity
from restframe.llm.toxicity import score_toxicity, train_toxicity
from restframe.llm.training import with_labels
from restframe.plans.lineage import materialize
from restframe.sources.tables import load

PIECE_MODEL = "piece_bpe_32k.model"
# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. The 25% `held_out` split is excluded from training."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(ensure_min_partitions(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, with flags for being too short or repetitive and passing all prose rules."""
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    measure_cols = {measure: col(measure.__name__) for measure in report}
    base_failed = reduce(or_, (rule.rejects(measure_cols) for rule in BASE_RULES))
    checked = check_quality(
        ensure_min_partitions(load(spark, data_dir, "documents")), report=report
    )
    return checked.select(
        "doc_id", *measure_cols.values(), base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicates(
        ensure_min_partitions(load(spark, data_dir, "documents")),
        Similarity(shingle_words=2),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and checksum the remaining bytes."""
    return remove_repeats(
        ensure_min_partitions(load(spark, data_dir, "documents")), length=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine, excluding self, of each vector whose id is divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels in the 20% `held_out` split are excluded from training."""
    docs, labels = _load_with_holdout(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity(with_labels(docs, labels, "toxic")))
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `weighted_mix` samples from each document (`taken`), with its source's size and target."""
    docs = ensure_min_partitions(load(spark, data_dir, "documents"))
    mix = weighted_mix(
        materialize(docs.select("doc_id", "source", word_count().alias("size"))),
        col("size"),
    )
    return null_safe_left_join(
        mix.documents, broadcast(mix.sources), source=col("source")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_text(ensure_min_partitions(load(spark, data_dir, "pages")))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict combined and per-view quality probabilities, co-training without the 20% `held_out` split's labels."""
    docs, labels = _load_with_holdout(spark, data_dir)
    scored = score_quality(docs, cotrain_quality(with_labels(docs, labels, "quality")))
    return scored.selectExpr(
        "doc_id",
        "score",
        "score >= 0.5 AS kept",
        "content_score",
        "metadata_score",
        "held_out",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampled segmentation, its piece count and whether it round-trips losslessly."""
    return tokenize_documents(
        ensure_min_partitions(load(spark, data_dir, "documents")), tokenizer_dir
    )


QUERIES = (
    document_languages,
    rule_verdicts,
    near_duplicate_groups,
    repeated_passages,
    nearest_embeddings,
    toxicity_scores,
    source_mix,
    page_texts,
    quality_scores,
    sampled_pieces,
)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize with PIECE_MODEL from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    vocabulary = pieces.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return pieces.encode(docs, vocabulary).selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(coalesce(array_size(piece_ids), 0)) AS n_pieces",
        "lossless",
    )


def weighted_mix(docs: DataFrame, size: Column) -> Mix:
    """Build a corpus-sized mix weighted by SOURCE_WEIGHTS, sampling each document at most three times."""
    return mix_sources(
        docs,
        array("source"),
        size,
        lambda names: dict(zip(names, cycle(SOURCE_WEIGHTS))),
    )


def word_count() -> Column:
    return zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _load_with_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load all documents with a `held_out` flag, and the labels for the training split only."""
    docs = ensure_min_partitions(load(spark, data_dir, "documents")).withColumn(
        "held_out", _assign_fold(5) == 0
    )
    return docs, load(spark, data_dir, "labels").where(_assign_fold(5) != 0)
