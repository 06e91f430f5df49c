"""Corpus pipeline stages, each with the signature (spark, docs, data_dir).

Every stage except `tokenize` returns its input columns. `data_dir` is a directory of tables, as in `queries`.
All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    length,
    lit,
    size,
    struct,
    when,
)

from restframe.llm.frames import unique_column_name
from restframe.llm.near_duplicates import drop_near_duplicates
from restframe.llm.queries import (
    ensure_min_partitions,
    tokenize_documents,
    weighted_mix,
    word_count,
)
from restframe.llm.repeats import remove_repeats
from restframe.llm.toxicity import score_toxicity, train_toxicity
from restframe.llm.training import with_labels
from restframe.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `data_dir` and drop rows scoring 0.5 or higher.

    Null and empty texts are scored too. If there are no labels, nothing is dropped.
    """
    training_docs = ensure_min_partitions(load(spark, data_dir, "documents"))
    model = train_toxicity(
        with_labels(training_docs, load(spark, data_dir, "labels"), "toxic")
    )
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(ensure_min_partitions(docs), model, score_col)
        .where(col(score_col) < 0.5)
        .drop(score_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Clusters are connected components of pairs with at least 80% Jaccard similarity over five-word shingles.
    Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, respecting character boundaries, and update `n_chars`.

    A document is dropped if removal leaves only whitespace. Documents without repeats, even empty ones, are unchanged.
    """
    deduplicated = remove_repeats(
        _pack_passthrough_columns(ensure_min_partitions(docs), "doc_id", "text"),
        whole_characters=True,
    )
    is_unchanged = size("removed") == 0
    text = col("kept").cast("string")
    n_chars = length(text).cast(docs.schema["n_chars"].dataType)
    updated_row = col("row").withField("text", text).withField("n_chars", n_chars)
    original_row = col("row").withField("text", col("text"))
    # Use explode because a filter would be pushed below the projection and evaluate the removal twice.
    rows = when(is_unchanged, array(original_row)).when(
        text.rlike(r"\S"), array(updated_row)
    )
    return deduplicated.select(explode(rows).alias("row")).select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source's share of words follows its weight.

    A document appears up to three times, with its original id. Documents with no words are dropped, and a null
    source is treated as a separate source.
    """
    mix = weighted_mix(
        _pack_passthrough_columns(
            ensure_min_partitions(docs), "doc_id", "text", "source"
        ),
        word_count(),
    )
    row = col("row").withField("text", col("text"))
    return mix.documents.select(
        explode(array_repeat(row, col("copies"))).alias("row")
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, sampled `piece_ids` (null for a null text), `n_pieces` and `lossless` for each row."""
    return tokenize_documents(ensure_min_partitions(docs))


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` plus a `row` struct, with text blanked, so an operator cannot overwrite input columns."""
    return docs.select(
        *required_cols, struct("*").withField("text", lit("")).alias("row")
    )
