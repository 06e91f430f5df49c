import hashlib
import re
from itertools import pairwise

from tests.models.common import (
    AS_OF,
    NOT_JSON,
    parse_json_object,
    batch_uri,
    canonical,
    get_nested,
    cache_state,
    group_rows,
    is_path_parameter,
    is_success,
    methods_of,
    parameters_of,
    parse_json,
    properties_of,
    takes_body,
    uses_data_wrapper,
)


def _group_by_version(fetches):
    return group_rows(
        fetches,
        lambda f: (f.service, f.api_version),
        lambda f: (f.fetched_at, f.fetch_id),
    )


def _revisions_by_version(tables):
    return _group_by_version(
        f
        for f in tables.description_fetches
        if f.status == 200 and parse_json_object(f.body) is not None
    )


def _latest_descriptions(tables):
    return [
        (version, parse_json_object(fetches[-1].body))
        for version, fetches in _revisions_by_version(tables).items()
    ]


def _latest_methods(tables):
    return [
        ((*version, name), doc, method)
        for version, doc in _latest_descriptions(tables)
        for name, method in methods_of(doc).items()
    ]


def _count_missing_fields(value, *names):
    return sum(get_nested(value, name, str) is None for name in names)


def _collect_refs(value):
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return ({get_nested(value, "$ref", str)} - {None}).union(
        *map(_collect_refs, children)
    )


def _ref_distances(doc, root):
    distances, frontier = {}, _collect_refs(root)
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=0) + 1)
        frontier = (
            _collect_refs([doc.get("schemas", {}).get(name) for name in frontier])
            - distances.keys()
        )
    return distances


def max_upload_bytes(upload):
    size = upload.get("maxSize", "")
    if len(size) < 2:
        return 0
    if match := re.fullmatch(r"([0-9]+)([KMGT]B)?", size, re.IGNORECASE | re.ASCII):
        return int(match[1]) * 1024 ** ["", "KB", "MB", "GB", "TB"].index(
            (match[2] or "").upper()
        )
    return None


def read_catalog(tables):
    for key, doc, method in _latest_methods(tables):
        is_incomplete = any(
            _count_missing_fields(m, "id", "httpMethod", "path")
            for m in methods_of(doc).values()
        )
        if not is_incomplete and not _count_missing_fields(
            doc, "rootUrl", "servicePath"
        ):
            url = doc["rootUrl"] + doc["servicePath"] + method["path"]
            refs = get_nested(method, "request/$ref", str), get_nested(
                method, "response/$ref", str
            )
            supports_download = method.get("supportsMediaDownload") is True
            yield *key, method["id"], method["httpMethod"], url, batch_uri(
                doc
            ), uses_data_wrapper(doc), *refs, supports_download


def refresh_description_cache(tables):
    for version, fetches in _group_by_version(tables.description_fetches).items():
        cacheable = [
            f
            for f in fetches
            if f.fetched_at <= AS_OF
            and is_success(f.status)
            and parse_json(f.body) is not NOT_JSON
        ]
        if not cacheable:
            yield *version, "absent", None, None, None
            continue
        entry = cacheable[-1]
        state = cache_state(cacheable[-1].fetched_at)
        digest = (
            hashlib.sha256(entry.body.encode()).hexdigest()
            if state == "fresh"
            else None
        )
        yield *version, state, entry.fetch_id, entry.fetched_at, digest


def catalog_parameters(tables):
    for key, doc, method in _latest_methods(tables):
        param_specs = parameters_of(doc, method)
        if takes_body(method):
            param_specs["body"] = {"type": "object"}
        if method.get("mediaUpload"):
            param_specs |= {"media_body": {}, "media_mime_type": {}}
        for name, spec in param_specs.items():
            column = ("" if name[:1].isalpha() else "x") + "".join(
                c if c.isalnum() else "_" for c in name
            )
            location = (
                "path" if is_path_parameter(name, method) else spec.get("location")
            )
            constraints = (
                spec.get("required", False),
                spec.get("repeated", False),
                spec.get("pattern"),
            )
            yield *key, name, column, spec.get(
                "type", "string"
            ), location, *constraints, len(spec.get("enum", []))


def catalog_paging(tables):
    def find_token_name(names):
        return next(
            (name for name in ("pageToken", "nextPageToken") if name in names), None
        )

    for key, doc, method in _latest_methods(tables):
        response_fields = properties_of(doc, method.get("response", {}))
        query_param = find_token_name(parameters_of(doc, method))
        body_field = find_token_name(properties_of(doc, method.get("request", {})))
        array_fields = [
            name
            for name, schema in response_fields.items()
            if schema.get("type") == "array"
        ]
        items_field = (
            "items"
            if "items" in response_fields
            else array_fields[0] if len(array_fields) == 1 else None
        )
        if find_token_name(response_fields) and (query_param or body_field):
            yield *key, find_token_name(response_fields), query_param or body_field, (
                "query" if query_param else "body"
            ), items_field


def catalog_upload_policies(tables):
    for key, doc, method in _latest_methods(tables):
        if upload := method.get("mediaUpload"):
            url_parts = [
                doc.get("rootUrl"),
                "upload/",
                doc.get("servicePath"),
                method.get("path"),
            ]
            url = None if None in url_parts else "".join(url_parts)
            yield *key, url, ",".join(upload.get("accept", [])), _null_on_overflow(
                max_upload_bytes(upload)
            )


def _null_on_overflow(number):
    return number if number is not None and number < 2**63 else None


def validate_descriptions(tables):
    for fetch in tables.description_fetches:
        doc = parse_json_object(fetch.body)
        if fetch.status != 200 or doc is None:
            yield fetch.fetch_id, (
                "not_json" if fetch.status == 200 else "not_fetched"
            ), 1
            continue
        methods = methods_of(doc).values()
        counts = {
            "missing_root_field": _count_missing_fields(doc, "rootUrl", "servicePath"),
            "incomplete_method": sum(
                _count_missing_fields(m, "id", "httpMethod", "path") > 0
                for m in methods
            ),
            "dangling_ref": len(_collect_refs(doc) - doc.get("schemas", {}).keys()),
            "bad_max_size": sum(
                max_upload_bytes(m.get("mediaUpload", {})) is None for m in methods
            ),
        }
        yield from ((fetch.fetch_id, problem, n) for problem, n in counts.items() if n)


def schema_fields(tables):
    scalar_types = {
        "string": "string",
        "null": "string",
        "integer": "bigint",
        "number": "double",
        "boolean": "boolean",
    }

    def flatten_schema(schemas, node, path, depth, ancestor_refs):
        if "$ref" in node:
            if node["$ref"] in ancestor_refs or node["$ref"] not in schemas:
                yield path, depth, "variant", True
            else:
                yield from flatten_schema(
                    schemas,
                    schemas[node["$ref"]],
                    path,
                    depth,
                    [*ancestor_refs, node["$ref"]],
                )
            return
        data_type = scalar_types.get(node.get("type"), "variant")
        children = {}
        if node.get("type") == "array" and "items" in node:
            data_type = "array"
            children = {"[]": node["items"]}
        elif node.get("type") == "object" and "properties" in node:
            data_type = "struct"
            children = {f".{name}": child for name, child in node["properties"].items()}
        elif node.get("type") == "object" and "additionalProperties" in node:
            data_type = "map"
            children = {"{}": node["additionalProperties"]}
        yield path, depth, data_type, False
        for segment, child in children.items():
            yield from flatten_schema(
                schemas, child, path + segment, depth + 1, ancestor_refs
            )

    for version, doc in _latest_descriptions(tables):
        for name in doc.get("schemas", {}):
            yield from (
                (*version, name, *row)
                for row in flatten_schema(doc["schemas"], {"$ref": name}, "$", 0, [])
            )


def schema_references(tables):
    for version, doc in _latest_descriptions(tables):
        schemas = doc.get("schemas", {})
        reachable = {
            name: _ref_distances(doc, schema).keys() & schemas.keys()
            for name, schema in schemas.items()
        }
        method_refs = [
            _ref_distances(doc, [m.get("request"), m.get("response")])
            for m in methods_of(doc).values()
        ]
        for name in schemas:
            cycle_group = min(
                (other for other in reachable[name] if name in reachable[other]),
                default=None,
            )
            yield *version, name, len(reachable[name]), name in reachable[
                name
            ], cycle_group, sum(name in refs for refs in method_refs)


def catalog_changes(tables):
    def diff_methods(old, new):
        if old is None or new is None:
            yield "added" if old is None else "removed", ""
            return
        for field, change in (("httpMethod", "verb_changed"), ("path", "path_changed")):
            if old.get(field) != new.get(field):
                yield change, ""
        old_params = old.get("parameters", {})
        new_params = new.get("parameters", {})
        yield from (
            ("parameter_removed", name)
            for name in old_params.keys() - new_params.keys()
        )
        for name, spec in new_params.items():
            if spec.get("required") and not old_params.get(name, {}).get("required"):
                yield "parameter_required", name
            elif name not in old_params:
                yield "parameter_added", name

    for version, fetches in _revisions_by_version(tables).items():
        for previous, current in pairwise(fetches):
            old, new = methods_of(parse_json_object(previous.body)), methods_of(
                parse_json_object(current.body)
            )
            for accessor in old.keys() | new.keys():
                for change, name in diff_methods(old.get(accessor), new.get(accessor)):
                    yield current.fetch_id, accessor, change, name, *version, change not in (
                        "added",
                        "parameter_added",
                    )


def schema_change_impact(tables):
    for version, fetches in _revisions_by_version(tables).items():
        if len(fetches) < 2:
            continue
        doc = parse_json_object(fetches[-1].body)
        old, new = parse_json_object(fetches[-2].body).get("schemas", {}), doc.get(
            "schemas", {}
        )
        for accessor, method in methods_of(doc).items():
            distances = _ref_distances(
                doc, [method.get("request"), method.get("response")]
            )
            changed_schemas = sorted(
                (d, name)
                for name, d in distances.items()
                if canonical(old.get(name)) != canonical(new.get(name))
            )
            if changed_schemas:
                yield *version, accessor, len(changed_schemas), changed_schemas[0][
                    1
                ], changed_schemas[0][0]
