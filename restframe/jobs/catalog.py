"""Incrementally update the method catalog and the underlying API description cache."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, sha2, struct, when

from restframe.functions import json_values as J
from restframe.functions import times
from restframe.operators import catalog
from restframe.operators.catalog import VERSION_KEYS
from restframe.plans.lineage import materialize
from restframe.plans.reduce import max_row_per_key
from restframe.protocol import CACHE_MAX_AGE_S
from restframe.sources.store import KeyedTable, Table, run_concurrently


class Catalog(NamedTuple):
    methods: DataFrame
    parameters: DataFrame
    quarantine: DataFrame


def build_catalog(fetches: DataFrame, output: str) -> Catalog:
    """Update the `methods` and `parameters` tables from the latest description of each version.

    `fetches` can be a full or incremental crawl. Versions whose description changed have all their rows
    replaced; other versions are unchanged. Invalid fetches are written to `quarantine` with their `problem`.
    A latest description that is incomplete or has a pattern that cannot be compiled is also quarantined, leaving
    its version without methods.
    """
    spark = fetches.sparkSession
    versions = KeyedTable(spark, f"{output}/versions", VERSION_KEYS)
    methods = KeyedTable(spark, f"{output}/methods", [*VERSION_KEYS, "accessor"])
    parameters = KeyedTable(
        spark, f"{output}/parameters", [*VERSION_KEYS, "accessor", "parameter"]
    )
    quarantine = KeyedTable(spark, f"{output}/quarantine", ["fetch_id", "problem"])

    updates = materialize(_newer_descriptions(fetches, versions))
    changed = updates.where("is_changed")
    invalid_fetches = fetches.where(~catalog.is_valid_fetch()).select(
        "fetch_id", "status", "body"
    )
    errors = catalog.count_description_errors(
        invalid_fetches.union(changed.select("fetch_id", lit(200), "description"))
    )
    fatal_errors = errors.where(col("problem").isin(*catalog.FATAL_PROBLEMS))
    quarantined = quarantine.upsert(
        fatal_errors.union(catalog.count_invalid_patterns(changed))
    )

    new_methods = catalog.build_method_catalog(
        changed.join(quarantined, "fetch_id", "left_anti")
    )
    run_concurrently(
        spark,
        partial(methods.replace_groups, changed.select(*VERSION_KEYS), new_methods),
        partial(
            parameters.replace_groups,
            changed.select(*VERSION_KEYS),
            catalog.build_parameter_catalog(new_methods),
        ),
    )
    # Write `versions` last so that a run that fails before this point is reprocessed on retry.
    versions.upsert(updates.drop("description", "is_changed"))
    return Catalog(methods.read(), parameters.read(), quarantine.read())


def _newer_descriptions(fetches: DataFrame, versions: KeyedTable) -> DataFrame:
    latest = catalog.get_latest_descriptions(fetches).withColumn(
        "digest", sha2("description", 256)
    )
    if not versions.exists():
        return latest.withColumn("is_changed", lit(True))
    existing = versions.read().selectExpr(
        *VERSION_KEYS, "struct(fetched_at, fetch_id) AS known_at", "digest AS known"
    )
    return (
        latest.join(existing, VERSION_KEYS, "left")
        .where("known_at IS NULL OR known_at < struct(fetched_at, fetch_id)")
        .selectExpr(*latest.columns, "digest IS DISTINCT FROM known AS is_changed")
    )


def refresh_description_cache(
    fetches: DataFrame, output: str, as_of: datetime, max_age_s: int = CACHE_MAX_AGE_S
) -> DataFrame:
    """Update the `cache` table to hold only descriptions that are fresh at `as_of`, and list the rest in `refetch`.

    A version's entry is its latest successful fetch with valid JSON; a later failure never overwrites it.
    Returns every version with its `state` ('fresh', 'stale' or 'absent'), `fetch_id`, `stored_at` and, if
    fresh, `body`.
    """
    spark = fetches.sparkSession
    cache = KeyedTable(spark, f"{output}/cache", VERSION_KEYS)
    refetch = Table(spark, f"{output}/refetch")

    is_cacheable = (
        (col("fetched_at") <= times.timestamp_literal(as_of))
        & (col("status") < 300)
        & J.parse("body").isNotNull()
    )
    entry = when(
        is_cacheable, struct("fetch_id", col("fetched_at").alias("stored_at"), "body")
    )
    candidates = fetches.select(*VERSION_KEYS, inline(array(entry)))
    for existing in (table.read() for table in (cache, refetch) if table.exists()):
        candidates = candidates.unionByName(existing, allowMissingColumns=True)
    state = times.freshness("stored_at", as_of, max_age_s)
    candidates_with_state = candidates.withColumns(
        {"state": state, "body": when(state == "fresh", col("body"))}
    )
    entries = materialize(
        max_row_per_key(
            candidates_with_state,
            VERSION_KEYS,
            "stored_at",
            "fetch_id",
            isnotnull("body"),
        )
    )

    expired = refetch.replace(entries.where("body IS NULL").drop("body"))
    fresh = entries.where("body IS NOT NULL").drop("state")
    if cache.exists():
        new_entries = fresh.join(cache.read(), [*VERSION_KEYS, "fetch_id"], "left_anti")
        cache.upsert(new_entries, remove=cache.read(expired.select(*VERSION_KEYS)))
    else:
        cache.upsert(fresh)
    return entries
