"""Shared constants and helpers for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from restframe.operators.catalog import build_method_catalog
from restframe.sources.tables import load

# Reference timestamp for age and expiration checks.
AS_OF = datetime(2025, 3, 15)

DEPOT_URL = "https://depot.example/depot/v2/"
DEPOT_BATCH_URL = "https://depot.example/batch/depot/v2"


def load_pinned_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_method_catalog(load(spark, data_dir, "pinned_services"))


def filter_by_methods(df: DataFrame, *method_ids: str) -> DataFrame:
    return df.where(col("method_id").isin(*method_ids))


def build_object_schema(**field_types: str) -> dict:
    """Build a JSON object schema from field names and their scalar types."""
    return {
        "type": "object",
        "properties": {
            name: {"type": field_type} for name, field_type in field_types.items()
        },
    }
