from urllib.parse import quote_plus

from tests.models.calls import build_path_and_query, encode_query, resolve_call_methods
from tests.models.common import (
    NOT_JSON,
    parse_json_object,
    canonical,
    count,
    get_nested,
    group_rows,
    json_type_of,
    parameters_of,
    parse_json,
    pinned_methods,
    properties_of,
    snapshots_by_file,
    uses_data_wrapper,
)

FILE_LIST_METHODS = ("depot.files.list", "depot.files.search")


def _is_valid_page(page):
    return page.status == 200 and parse_json_object(page.body) is not None


def _page_payload(page):
    body = parse_json_object(page.body)
    return body.get("data", body) if page.method_id == "meter.gauges.list" else body


def valid_pages(tables, *method_ids):
    return [
        page
        for page in tables.page_fetches
        if (not method_ids or page.method_id in method_ids) and _is_valid_page(page)
    ]


def entries(page, field="items"):
    return get_nested(_page_payload(page), field, list) or []


def trace_page_chains(tables, *method_ids):
    """Follow each scan's page tokens and yield (scan_id, pages by token, visited pages, stop reason, stop token)."""
    pages = (
        page
        for page in tables.page_fetches
        if not method_ids or page.method_id in method_ids
    )
    for scan_id, rows in group_rows(pages, lambda page: page.scan_id).items():
        by_token = {page.page_token: page for page in rows}
        visited = {}
        token = ""
        while (
            token in by_token
            and token not in visited
            and _is_valid_page(by_token[token])
        ):
            visited[token] = by_token[token]
            token = (
                get_nested(_page_payload(by_token[token]), "nextPageToken", str) or None
            )
        if token is None or token in visited:
            stop_reason = "complete" if token is None else "loop"
        elif token not in by_token:
            stop_reason = "unrecorded"
        else:
            stop_reason = "undecodable" if by_token[token].status == 200 else "failed"
        yield scan_id, by_token, list(visited.values()), stop_reason, token


def page_chain_entries(tables, field, *method_ids):
    for scan_id, _, visited, stop_reason, _ in trace_page_chains(tables, *method_ids):
        for page_no, page in enumerate(visited):
            for position, item in enumerate(entries(page, field)):
                yield (scan_id, page_no, position), item, stop_reason


def read_collection(tables):
    for key, item, stop_reason in page_chain_entries(
        tables, "items", *FILE_LIST_METHODS
    ):
        string_fields = (
            get_nested(item, name, str) for name in ("id", "name", "mimeType")
        )
        metadata = (
            get_nested(item, "starred", bool),
            get_nested(item, "image/width", int),
            count(get_nested(item, "tags", list)),
        )
        yield *key, *string_fields, get_nested(item, "revision", int), get_nested(
            item, "size", int
        ), *metadata, stop_reason == "complete"


def read_collection_where(tables):
    for key, item, _ in page_chain_entries(tables, "items", "depot.files.list"):
        if get_nested(item, "mimeType", str) == "image/png" and get_nested(
            item, "starred", bool
        ):
            yield *key, get_nested(item, "id", str), get_nested(
                item, "name", str
            ), get_nested(item, "size", int)


def expand_collection(tables):
    scans = sorted(
        trace_page_chains(tables, "depot.files.comments.list"), key=lambda scan: scan[0]
    )
    pages_by_file = {
        by_token[""].parent_id: visited
        for _, by_token, visited, _, _ in scans
        if "" in by_token
    }
    for file_id, snapshot in snapshots_by_file(tables, "base").items():
        for position, item in enumerate(
            c
            for page in pages_by_file.get(file_id, [])
            for c in entries(page, "comments")
        ):
            string_fields = (
                get_nested(item, name, str) for name in ("id", "ownerId", "text")
            )
            yield file_id, position, snapshot.account_id, *string_fields, get_nested(
                item, "resolved", bool
            )


def export_service_tables(tables):
    methods = pinned_methods(tables)
    for method_id, pages in group_rows(
        tables.page_fetches, lambda page: page.method_id
    ).items():
        doc, method = methods.get(method_id, ({}, {}))
        collection_fields = [
            (name, container_type, get_nested(schema, f"{element_key}/$ref", str))
            for name, schema in properties_of(doc, method.get("response", {})).items()
            for declared_type, element_key, container_type in (
                ("array", "items", list),
                ("object", "additionalProperties", dict),
            )
            if schema.get("type") == declared_type
            and get_nested(schema, f"{element_key}/$ref", str)
        ]
        if len(collection_fields) == 1:
            name, container_type, ref = collection_fields[0]
            bodies = [parse_json(page.body) for page in pages if _is_valid_page(page)]
            valid_payloads = [
                v
                for v in (
                    body.get("data", body) if uses_data_wrapper(doc) else body
                    for body in bodies
                )
                if isinstance(v, dict)
            ]
            n_rows = sum(
                len(get_nested(payload, name, container_type) or [])
                for payload in valid_payloads
            )
            n_fields = len(properties_of(doc, {"$ref": ref}))
            yield method_id, name, ref, n_fields, len(valid_payloads), len(pages) - len(
                valid_payloads
            ), n_rows


def select_fields(tables):
    def apply_mask(value, mask, allow_array=True):
        if not mask:
            return value
        if isinstance(value, list) and allow_array:
            return [apply_mask(element, mask, False) for element in value]
        return (
            {key: apply_mask(value[key], mask[key]) for key in mask if key in value}
            if isinstance(value, dict)
            else None
        )

    for page in valid_pages(tables, *FILE_LIST_METHODS):
        for position, item in enumerate(entries(page)):
            grants = get_nested(item, "grants", list)
            roles = (
                None
                if grants is None
                else ",".join(get_nested(grant, "role", str) or "" for grant in grants)
            )
            masked = canonical(
                apply_mask(
                    item,
                    {
                        "id": {},
                        "image": {"lens": {"maker": {}}},
                        "grants": {"role": {}},
                    },
                )
            )
            string_fields = get_nested(item, "id", str), get_nested(
                item, "image/lens/maker", str
            )
            yield page.scan_id, page.page_token, position, *string_fields, roles, masked


def explode_items(tables):
    for page in valid_pages(tables):
        if page.method_id == "meter.gauges.list":
            keyed_items = (
                get_nested(_page_payload(page), "gauges", dict) or {}
            ).items()
        else:
            array_fields = [
                name
                for name, value in _page_payload(page).items()
                if isinstance(value, list)
            ]
            keyed_items = enumerate(
                entries(page, array_fields[0] if len(array_fields) == 1 else "items")
            )
        for key, item in keyed_items:
            n_fields = len(item) if isinstance(item, dict) else None
            yield page.scan_id, page.page_token, str(key), page.method_id, get_nested(
                item, "id", str
            ), n_fields


def flatten_recursive_items(tables):
    def flatten_nodes(nodes, path, parent_id):
        for position, node in enumerate(nodes or []):
            if isinstance(node, dict):
                node_path = [*path, str(position)]
                node_id = get_nested(node, "id", str)
                descendants = list(
                    flatten_nodes(get_nested(node, "replies", list), node_path, node_id)
                )
                yield ".".join(node_path), len(path), node_id, parent_id, len(
                    descendants
                )
                yield from descendants

    for page in valid_pages(tables, "depot.files.comments.list"):
        yield from (
            (page.scan_id, page.page_token, *node)
            for node in flatten_nodes(entries(page, "comments"), [], None)
        )


def payload_drift(tables):
    declared_fields = pinned_methods(tables)["depot.files.list"][0]["schemas"]["File"][
        "properties"
    ]
    objects = [
        (page, item)
        for page in valid_pages(tables, *FILE_LIST_METHODS)
        for item in entries(page)
        if json_type_of(item) == "object"
    ]
    observed_fields = [
        (name, json_type_of(value), page.fetched_at)
        for page, item in objects
        for name, value in item.items()
    ]
    for (name, actual), rows in group_rows(
        observed_fields, lambda row: row[:2]
    ).items():
        expected = (
            declared_fields[name].get("type", "object")
            if name in declared_fields
            else None
        )
        is_compatible = (
            actual in ("null", expected)
            or expected == "any"
            or (actual, expected) == ("number", "integer")
        )
        status = (
            "undeclared" if expected is None else "ok" if is_compatible else "mismatch"
        )
        yield name, actual, expected, status, len(rows), min(row[2] for row in rows)


def next_page_requests(tables):
    for scan_id, pages in group_rows(
        valid_pages(tables), lambda p: p.scan_id, lambda p: (p.fetched_at, p.page_token)
    ).items():
        last_page = pages[-1]
        token = get_nested(_page_payload(last_page), "nextPageToken", str)
        if not token or token in {page.page_token for page in pages}:
            continue
        if last_page.verb != "GET":
            body = (parse_json_object(last_page.request_body) or {}) | {
                "pageToken": token
            }
            yield scan_id, token, last_page.verb, last_page.uri, canonical(body)
            continue
        url, separator, fragment = last_page.uri.partition("#")
        base_url, _, query = url.partition("?")
        token_param, params = "pageToken=" + quote_plus(token), (
            query.split("&") if query else []
        )
        matches = [param.split("=")[0] == "pageToken" for param in params]
        params = [
            token_param if is_token else param
            for param, is_token in zip(params, matches)
        ] + ([] if any(matches) else [token_param])
        yield scan_id, token, "GET", f"{base_url}?{'&'.join(params)}{separator}{fragment}", None


def audit_page_chains(tables):
    for scan_id, by_token, visited, stop_reason, token in trace_page_chains(tables):
        yield scan_id, stop_reason, token, len(visited), len(by_token) - len(visited)


def crawl_nested_collections(tables):
    children, folders = {}, set()
    for page in valid_pages(tables, "depot.files.list"):
        files = [
            item for item in entries(page) if get_nested(item, "id", str) is not None
        ]
        children.setdefault(page.parent_id, set()).update(item["id"] for item in files)
        folders.update(
            item["id"] for item in files if item.get("mimeType") == "inode/directory"
        )
    visited, parents, depth = {}, [None], 0
    while parents:
        for parent in parents:
            for child in children.get(parent, ()):
                visited.setdefault(child, (depth, parent))
        parents, depth = (
            sorted(f for f in folders & visited.keys() if visited[f][0] == depth),
            depth + 1,
        )
    for file_id, depth_and_parent in visited.items():
        yield file_id, *depth_and_parent, file_id in folders, file_id in folders and file_id not in children


def upsert_listed_files(tables):
    records = []
    for page in valid_pages(tables, *FILE_LIST_METHODS):
        for position, item in enumerate(entries(page)):
            revision = get_nested(item, "revision", int)
            if get_nested(item, "id", str) is not None:
                records.append(
                    (
                        item,
                        revision is not None,
                        revision,
                        page.fetched_at,
                        page.scan_id,
                        page.page_token,
                        position,
                    )
                )
    for file_id, rows in group_rows(
        records, lambda row: row[0]["id"], lambda row: row[1:]
    ).items():
        item = rows[-1][0]
        fetch_times = [row[3] for row in rows]
        fields = (
            get_nested(item, "revision", int),
            get_nested(item, "name", str),
            get_nested(item, "size", int),
        )
        yield file_id, *fields, min(fetch_times), max(fetch_times)


def listing_deltas(tables):
    def get_latest_revisions(pages):
        files = (
            item
            for page in pages
            for item in entries(page)
            if get_nested(item, "id", str) is not None
        )
        return {
            file_id: max(
                {get_nested(item, "revision", int) for item in items} - {None},
                default=None,
            )
            for file_id, items in group_rows(files, lambda item: item["id"]).items()
        }

    complete_scans = [
        pages
        for _, _, pages, stop_reason, _ in trace_page_chains(tables, "depot.files.list")
        if stop_reason == "complete"
    ]
    by_folder = group_rows(
        complete_scans,
        lambda p: (p[0].account_id, p[0].parent_id),
        lambda p: (p[0].fetched_at, p[0].scan_id),
    )
    for folder_key, scans in by_folder.items():
        if folder_key[1] is not None and len(scans) >= 2:
            old, new = get_latest_revisions(scans[-2]), get_latest_revisions(scans[-1])
            for file_id in {file_id for file_id, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if file_id not in old
                    else "removed" if file_id not in new else "revised"
                )
                yield *folder_key, file_id, change, old.get(file_id), new.get(file_id)


def plan_queued_scans(tables):
    def find_token_name(names):
        return next(
            (name for name in ("pageToken", "nextPageToken") if name in names), None
        )

    for call, doc, method in resolve_call_methods(tables):
        query_param = find_token_name(parameters_of(doc, method))
        token_name = query_param or find_token_name(
            properties_of(doc, method.get("request", {}))
        )
        if not token_name or not find_token_name(
            properties_of(doc, method.get("response", {}))
        ):
            continue
        _, query = build_path_and_query(call, doc, method)
        body = {} if call.body is None and not query_param else parse_json(call.body)
        if uses_data_wrapper(doc) and isinstance(body, dict) and "data" not in body:
            body = {"data": body}
        payload = (
            body["data"] if uses_data_wrapper(doc) and isinstance(body, dict) else body
        )
        if query_param:
            query[token_name] = ["p2+/="]
        elif isinstance(payload, dict):
            payload[token_name] = "p2+/="
        else:
            body = NOT_JSON
        next_body = None if body is NOT_JSON else canonical(body)
        yield call.call_id, (
            "query" if query_param else "body"
        ), token_name, encode_query(query), next_body
