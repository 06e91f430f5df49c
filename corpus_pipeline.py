"""Convert raw documents to token ids: filter toxic text, deduplicate documents and passages, mix sources, tokenize."""

from pyspark.sql import DataFrame, SparkSession

from restframe.llm import stages
from restframe.plans.lineage import materialize
from restframe.sources.tables import load

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_copies),
    ("repeated_passages", stages.cut_repeats),
    ("source_mix", stages.mix_by_source),
    ("sentence_pieces", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
