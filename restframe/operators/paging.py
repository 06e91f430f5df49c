"""Follow pagination token chains in landed pages to find reachable pages, audit scans and resume them.

`pages` has the schema of the `page_fetches` table and may contain exact duplicate rows. `wrapped` is a
condition that is true for rows from a service that uses the data wrapper. Chains are traversed using only
the tokens, so ordering the pages does not shuffle their bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    raise_error,
    try_parse_json,
    when,
    zeroifnull,
)

from restframe.functions import json_values as J
from restframe.functions import uris
from restframe.functions.arrays import with_pushdown_barrier
from restframe.plans.graphs import chain_positions
from restframe.plans.lineage import materialize
from restframe.plans.reduce import max_row_per_key

PAGE_KEYS = ["scan_id", "page_token"]


def parse_valid_pages(pages: DataFrame, wrapped: Column | bool = False) -> DataFrame:
    """Return pages with status 200 and a JSON object body, adding the unwrapped value as `page`."""
    value = J.unwrap(J.parse_object("body", _page_label()), wrapped)
    return (
        pages.where("status = 200")
        .withColumn("page", with_pushdown_barrier(value))
        .where("page IS NOT NULL")
    )


def parse_accepted_pages(
    fetched_pages: DataFrame, wrapped: Column | bool = False
) -> DataFrame:
    """Like `parse_valid_pages`, for pages that were validated at fetch time and have an `is_good` flag.

    That flag already determined whether the scan continued and counts as complete, so it is authoritative:
    an accepted page that cannot be parsed here raises an error and is never treated as empty.
    """
    error_suffix = lit(" is JSON that is too deep, too large or repeats a member name")
    value = coalesce(
        try_parse_json("body"),
        raise_error(concat(_page_label(), error_suffix)).cast("variant"),
    )
    return (
        fetched_pages.where("is_good")
        .drop("is_good")
        .withColumn("page", with_pushdown_barrier(J.unwrap(value, wrapped)))
    )


def _page_label() -> Column:
    return format_string("the page of scan %s at token '%s'", *PAGE_KEYS)


def extract_next_token(token_field: str = "nextPageToken") -> Column:
    """Return a valid page's next-page token, or null unless it is a non-empty string."""
    return nullif(J.string("page", token_field), lit(""))


def find_reachable_pages(
    pages: DataFrame, wrapped: Column | bool = False, token_field: str = "nextPageToken"
) -> DataFrame:
    """Return (scan_id, page_token, next_token, page_no) for each valid page reachable from the initial token ''."""
    edges = (
        parse_valid_pages(pages, wrapped)
        .select(*PAGE_KEYS, extract_next_token(token_field))
        .toDF("chain", "node", "next")
    )
    page_counts = pages.groupBy(col("scan_id").alias("chain")).count()
    return chain_positions(edges, page_counts).selectExpr(
        "chain AS scan_id",
        "node AS page_token",
        "next AS next_token",
        "int(position) AS page_no",
    )


def audit_page_chains(pages: DataFrame, wrapped: Column | bool = False) -> DataFrame:
    """Report how and at which token each scan's chain ends, with counts of reachable and unreachable pages.

    `ending` is 'complete', 'loop', or the reason the next page is unusable: 'unrecorded',
    'failed' or 'undecodable'.
    """
    value = when(col("status") == 200, J.unwrap(J.parse_object("body"), wrapped))
    # A chain's stop token can only refer to a valid page if that page was already visited, which means a cycle.
    stop_reason = (
        when(col("page").isNotNull(), "loop")
        .when(col("status") == 200, "undecodable")
        .otherwise("failed")
    )
    page_metadata = materialize(
        pages.withColumn("page", with_pushdown_barrier(value))
        .select(*PAGE_KEYS, extract_next_token(), stop_reason)
        .toDF("chain", "node", "next", "ending")
        .distinct()
    )
    page_counts = page_metadata.groupBy("chain").count()
    reachable_pages = chain_positions(
        page_metadata.where("ending = 'loop'").drop("ending"), page_counts
    )
    last_pages = max_row_per_key(reachable_pages.drop("node"), ["chain"], "position")
    n_reached = zeroifnull(col("position") + 1)
    chain_ends = page_counts.join(last_pages, "chain", "left").withColumn(
        "node", when(n_reached == 0, "").otherwise(col("next"))
    )
    return chain_ends.join(
        page_metadata.drop("next"), ["chain", "node"], "left"
    ).select(
        col("chain").alias("scan_id"),
        when(col("node").isNull(), "complete")
        .otherwise(coalesce("ending", lit("unrecorded")))
        .alias("ending"),
        col("node").alias("stop_token"),
        n_reached.alias("pages_reached"),
        (col("count") - n_reached).alias("pages_left"),
    )


def build_next_page_requests(
    pages: DataFrame,
    wrapped: Column | bool = False,
    request_token: str = "pageToken",
    response_token: str = "nextPageToken",
) -> DataFrame:
    """Build the next request for each scan whose latest valid page points to a page that has not landed yet.

    GET requests carry the token in the query string, with other parameters unchanged. Other verbs carry it in the body.
    """
    valid_pages = parse_valid_pages(pages, wrapped).withColumn(
        "next_token", extract_next_token(response_token)
    )
    page_metadata = materialize(
        valid_pages.select(
            *PAGE_KEYS, "fetched_at", "verb", "uri", "request_body", "next_token"
        )
    )
    latest_pages = max_row_per_key(
        page_metadata, ["scan_id"], "fetched_at", "page_token"
    ).where("next_token IS NOT NULL")
    fetched_tokens = page_metadata.select(
        "scan_id", col("page_token").alias("next_token")
    ).distinct()
    token_name = lit(request_token)
    token = col("next_token")
    in_query = col("verb") == "GET"
    return latest_pages.join(
        fetched_tokens, ["scan_id", "next_token"], "left_anti"
    ).select(
        "scan_id",
        "next_token",
        "verb",
        when(in_query, uris.with_query_value("uri", token_name, token))
        .otherwise(col("uri"))
        .alias("next_uri"),
        when(~in_query, J.with_member("request_body", token_name, token)).alias(
            "next_body"
        ),
    )
