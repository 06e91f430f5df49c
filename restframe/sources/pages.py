"""Fetching paged collections.

Only a page tells how to ask for the next, so a scan is serial and the parallelism comes from having many:
split a large collection by any parameter its method takes. Pages stream out as they arrive.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when
from pyspark.sql.types import ArrayType

from restframe.functions import json_values as J
from restframe.functions import uris
from restframe.plans.tasks import Record, columns_to_ddl
from restframe.protocol import JSON_TYPE
from restframe.sources import retrying
from restframe.sources.descriptions import Method
from restframe.sources.transport import Connection, Reply, Request, Transport

_PAGE_FIELDS = """
    page_no int, page_token string, method_id string, verb string, uri string, request_body string,
    fetched_at timestamp_ntz, status int, fault string, body string, is_good boolean, next_token string"""


def plan_scans(
    rows: DataFrame,
    method: Method,
    scan_id: Column,
    arguments: Mapping[str, Column],
    body: Column | None = None,
) -> DataFrame:
    """One scan per row, as (scan_id, method_id, uri, request_body), with arguments taken from columns.

    An array gives a repeated argument, and a null none. `body` is a JSON object of search criteria, which
    goes with every page.
    """
    scans = rows.withColumn("_uri", method.address(arguments))
    for name, value in arguments.items():
        if name not in uris.template_variables(method.url_template):
            values = (
                value
                if isinstance(rows.select(value).schema[0].dataType, ArrayType)
                else array(value)
            )
            with_values = uris.with_query_values(
                "_uri", lit(name), values.cast("array<string>")
            )
            scans = scans.withColumn(
                "_uri", when(value.isNotNull(), with_values).otherwise(col("_uri"))
            )
    criteria = coalesce(
        lit(body), lit("{}" if method.token_in == "body" else None)
    ).cast("string")
    return scans.select(
        scan_id.alias("scan_id"),
        lit(method.method_id).alias("method_id"),
        col("_uri").alias("uri"),
        (J.wrap(criteria) if method.data_wrapper else criteria).alias("request_body"),
    )


def fetch_pages(
    scans: DataFrame,
    methods: Sequence[Method],
    transport: Transport,
    retries: int = 0,
    max_pages: int | None = None,
) -> DataFrame:
    """Follow each scan's tokens from its `page_no` and `page_token`, for at most `max_pages` pages.

    A scan goes on past an empty page. It stops after a page that is not good, has no token, or repeats one.
    """
    by_id = {method.method_id: method for method in methods}

    def talk(scan: Record, connection: Connection) -> Iterator[Record]:
        method = by_id[scan["method_id"]]
        token = scan["page_token"]
        page_no = scan["page_no"]
        used = set()
        while (
            token is not None
            and token not in used
            and page_no < (scan["until_page"] or math.inf)
        ):
            used.add(token)
            request = build_page_request(method, scan, token)._replace(step=page_no)
            reply = retrying.final_reply(
                connection, request, (scan["scan_id"], page_no), retries
            )
            if reply is None:
                return
            is_good, next_token = _parse_next_token(method, reply)
            yield {
                **scan,
                "page_no": page_no,
                "page_token": token,
                "verb": request.verb,
                "uri": request.uri,
                "request_body": retrying.as_text(request.body),
                "fetched_at": retrying.replied_at(connection, reply),
                "status": reply.status,
                "fault": reply.fault,
                "body": retrying.as_text(reply.body),
                "is_good": is_good,
                "next_token": next_token,
            }
            token, page_no = next_token, page_no + 1

    until_page = (col("page_no") + lit(max_pages)).alias("until_page")
    work = scans.select(
        "scan_id",
        "method_id",
        "uri",
        "request_body",
        "page_no",
        "page_token",
        until_page,
    )
    return transport.converse(
        work, "scan_id", talk, f"{columns_to_ddl(work, 'scan_id')}, {_PAGE_FIELDS}"
    )


def build_page_request(method: Method, scan: Record, token: str) -> Request:
    """A scan's first request with only the token changed. In a wrapped body, the token goes inside `data`."""
    uri, body = scan["uri"], scan["request_body"]
    if token and method.token_in == "body":
        criteria = retrying.json_object(body) or {}
        if method.data_wrapper and not isinstance(criteria.get("data"), dict):
            criteria = {"data": criteria}
        (criteria["data"] if method.data_wrapper else criteria)[
            method.request_token
        ] = token
        body = json.dumps(criteria)
    elif token:
        address, _, query = uri.partition("#")[0].partition("?")
        name = quote_plus(method.request_token)
        pairs = [pair for pair in query.split("&") if pair]
        names = [pair.partition("=")[0] for pair in pairs]
        others = [pair for pair, other in zip(pairs, names) if other != name]
        others.insert([*names, name].index(name), f"{name}={quote_plus(token)}")
        uri = address + "?" + "&".join(others)
    headers = {"accept": JSON_TYPE} | (
        {} if body is None else {"content-type": JSON_TYPE}
    )
    return Request(method.verb, uri, headers, retrying.as_bytes(body))


def _parse_next_token(method: Method, reply: Reply) -> tuple[bool, str | None]:
    """Whether a page is good, and the token it points to."""
    body = retrying.json_object(reply.body) if reply.status == 200 else None
    if body is None:
        return False, None
    page = body.get("data", body) if method.data_wrapper else body
    token = (
        page.get(method.response_token)
        if method.token_in and isinstance(page, dict)
        else None
    )
    if not token or not isinstance(token, str):
        return True, None
    # JSON can spell half a surrogate pair, which no column can hold.
    return True, token.encode(errors="replace").decode()
