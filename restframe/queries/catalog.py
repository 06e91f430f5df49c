"""Queries over crawled service descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, sha2

from restframe.jobs import catalog as jobs
from restframe.operators import catalog, schemas
from restframe.operators.catalog import VERSION_KEYS
from restframe.plans.lineage import new_scratch_dir
from restframe.queries.common import AS_OF
from restframe.sources.tables import load


def _load_latest_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.get_latest_descriptions(load(spark, data_dir, "description_fetches"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the callable methods of each service version whose latest description is usable."""
    catalog_tables = jobs.build_catalog(
        load(spark, data_dir, "description_fetches"), new_scratch_dir(spark, "catalog")
    )
    return catalog_tables.methods.select(
        *VERSION_KEYS,
        *("accessor", "method_id", "verb", "url_template", "batch_uri", "data_wrapper"),
        *("request_ref", "response_ref", "supports_download"),
    )


def refresh_description_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each version's cached description as fresh, stale or absent, using a one-day TTL."""
    fetches = load(spark, data_dir, "description_fetches")
    entries = jobs.refresh_description_cache(
        fetches, new_scratch_dir(spark, "description-cache"), AS_OF
    )
    return entries.select(
        *VERSION_KEYS,
        "state",
        "fetch_id",
        "stored_at",
        sha2("body", 256).alias("body_sha256"),
    )


def catalog_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each method's effective parameters and their validation rules."""
    return catalog.build_parameter_catalog(
        catalog.build_method_catalog(_load_latest_descriptions(spark, data_dir))
    ).drop("choices")


def catalog_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the methods that support pagination, with the locations of their page tokens and items."""
    paginated_methods = catalog.build_method_catalog(
        _load_latest_descriptions(spark, data_dir)
    ).where("token_in IS NOT NULL")
    return paginated_methods.select(
        *VERSION_KEYS,
        "accessor",
        "response_token",
        "request_token",
        "token_in",
        "items_field",
    )


def catalog_upload_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload method's URL, accepted media types and size limit."""
    upload_methods = catalog.build_method_catalog(
        _load_latest_descriptions(spark, data_dir)
    ).where("supports_upload")
    accepted_types = concat_ws(",", "upload_accept").alias("accepted")
    return upload_methods.select(
        *VERSION_KEYS, "accessor", "upload_url", accepted_types, "max_bytes"
    )


def validate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation errors in each fetched description by error type."""
    return catalog.count_description_errors(
        load(spark, data_dir, "description_fetches")
    )


def schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each declared schema into typed table fields."""
    return schemas.flatten_schema_fields(_load_latest_descriptions(spark, data_dir))


def schema_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify recursive, shared and unused schemas."""
    return schemas.compute_schema_usage(_load_latest_descriptions(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect method changes between consecutive revisions of each description and flag breaking changes."""
    return catalog.detect_method_changes(load(spark, data_dir, "description_fetches"))


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the methods whose tables need a schema update after the latest revision."""
    return schemas.find_impacted_methods(load(spark, data_dir, "description_fetches"))
