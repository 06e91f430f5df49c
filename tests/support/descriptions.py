"""Two small synthetic service descriptions for tests."""

import json


def ref(name):
    return {"$ref": name}


def array_of(item_schema):
    return {"type": "array", "items": item_schema}


def map_of(value_schema):
    return {"type": "object", "additionalProperties": value_schema}


def object_schema(**properties):
    """Build an object schema. A string value is shorthand for a property of that type."""
    property_schemas = {
        name: {"type": spec} if isinstance(spec, str) else spec
        for name, spec in properties.items()
    }
    return {"type": "object", "properties": property_schemas}


def query_param(value_type="string", **constraints):
    return {"type": value_type, "location": "query", **constraints}


def path_param(value_type="string", **constraints):
    return {"type": value_type, "location": "path", "required": True, **constraints}


def build_description(name, methods, **root_fields):
    """Build a service description. `methods` maps dotted accessors to (HTTP method, path, extra fields)."""
    doc = {
        "name": name,
        "version": "v1",
        "rootUrl": f"https://{name}.example/",
        "servicePath": "v1/",
        **root_fields,
    }
    for accessor, (http_method, path, extra_fields) in methods.items():
        *resources, method = accessor.split(".")
        node = doc
        for resource in resources:
            node = node.setdefault("resources", {}).setdefault(resource, {})
        method_spec = {
            "id": f"{name}.{accessor}",
            "httpMethod": http_method,
            "path": path,
            **extra_fields,
        }
        node.setdefault("methods", {})[method] = method_spec
    return doc


_FILE_ID_PARAM = {"fileId": path_param(pattern="f[0-9]+")}
_PAGE_TOKEN_PARAM = {"pageToken": query_param()}
_FILE_WRITE_SCHEMAS = {"request": ref("File"), "response": ref("File")}
_MEDIA_DOWNLOAD = {"supportsMediaDownload": True}
_MEDIA_UPLOAD = {"mediaUpload": {"accept": ["*/*"]}}
_LIST_FILTERS = {
    "parentId": query_param(),
    "mimeType": query_param(),
    "starred": query_param("boolean"),
    "pageSize": query_param("integer"),
    "min-score": query_param("number"),
    "tag": query_param(
        repeated=True, pattern="[a-z]+$|ALL", enum=["a", "b", "ALL of it", "1"]
    ),
}
_SUPPORTED_FORMATS = [
    "text/plain",
    "text/html;level=1",
    "text/html",
    "image/*",
    "application/pdf",
]

DEPOT = build_description(
    "depot",
    {
        "files.get": (
            "GET",
            "files/{fileId}",
            {
                "parameters": _FILE_ID_PARAM | {"fields": query_param(required=True)},
                "response": ref("File"),
                **_MEDIA_DOWNLOAD,
            },
        ),
        "files.list": (
            "GET",
            "files",
            {
                "parameters": _PAGE_TOKEN_PARAM | _LIST_FILTERS,
                "response": ref("FileList"),
            },
        ),
        "files.search": (
            "POST",
            "files:search",
            {"request": object_schema(pageToken="string"), "response": ref("FileList")},
        ),
        "files.insert": (
            "POST",
            "files",
            _FILE_WRITE_SCHEMAS | {"mediaUpload": {"accept": ["*/*"], "maxSize": "9"}},
        ),
        "files.patch": (
            "PATCH",
            "files/{fileId}",
            _FILE_WRITE_SCHEMAS | {"parameters": _FILE_ID_PARAM, **_MEDIA_UPLOAD},
        ),
        "files.delete": (
            "DELETE",
            "files/{fileId}",
            {"parameters": _FILE_ID_PARAM, "request": ref("File"), **_MEDIA_DOWNLOAD},
        ),
        "files.export": (
            "GET",
            "files/{fileId}/{page}/{fileId}",
            {
                "parameters": {
                    "fileId": query_param(),
                    "page": path_param("integer"),
                    "format": query_param(enum=_SUPPORTED_FORMATS),
                }
            },
        ),
        "files.comments.list": (
            "GET",
            "files/{fileId}/comments",
            {
                "parameters": _FILE_ID_PARAM | _PAGE_TOKEN_PARAM,
                "response": object_schema(
                    comments=array_of(ref("Comment")), nextPageToken="string"
                ),
            },
        ),
        "changes.list": (
            "GET",
            "changes",
            {
                "parameters": {"pageToken": query_param(required=True)},
                "response": ref("ChangeList"),
            },
        ),
        "changes.watch": (
            "POST",
            "changes/watch",
            {"parameters": {"pageToken": query_param(required=True)}, "request": {}},
        ),
        "owners.get": (
            "GET",
            "owners/{ownerId}",
            {
                "parameters": {"ownerId": path_param()},
                "response": object_schema(id="string"),
            },
        ),
        "icons.insert": (
            "POST",
            "icons",
            _FILE_WRITE_SCHEMAS
            | {"mediaUpload": {"accept": ["image/*", "text/csv"], "maxSize": "16"}},
        ),
    },
    batchPath="batch/depot",
    parameters={
        "alt": query_param(enum=["json", "media"]),
        "fields": query_param(),
        "trace": query_param(required=True),
    },
    schemas={
        "File": object_schema(
            id="string",
            name="string",
            mimeType="string",
            revision="integer",
            size="integer",
            starred="boolean",
            extra="any",
            tags=array_of({"type": "string"}),
            labels=map_of({"type": "string"}),
            grants=array_of(object_schema(role="string")),
            image=ref("Image"),
        ),
        "Image": object_schema(
            width="integer", lens=object_schema(maker="string", aperture="number")
        ),
        "FileList": object_schema(items=array_of(ref("File")), nextPageToken="string"),
        "Comment": object_schema(
            id="string", text="string", replies=array_of(ref("Comment"))
        ),
        "Change": object_schema(
            changeId="integer", fileId="string", removed="boolean", file=ref("File")
        ),
        "ChangeList": object_schema(
            changes=array_of(ref("Change")), nextPageToken="string"
        ),
    },
)

_GAUGE_METHOD = {"parameters": {"name": path_param()}, "response": ref("Gauge")}
METER = build_description(
    "meter",
    {
        "gauges.get": ("GET", "{+name}", _GAUGE_METHOD),
        "gauges.patch": ("PATCH", "{+name}", _GAUGE_METHOD | {"request": ref("Gauge")}),
        "gauges.search": (
            "POST",
            "search",
            {"request": object_schema(pageToken="string"), "response": ref("GaugeMap")},
        ),
        "gauges.list": (
            "GET",
            "gauges",
            {"parameters": _PAGE_TOKEN_PARAM, "response": ref("GaugeMap")},
        ),
    },
    features=["dataWrapper"],
    schemas={
        "Gauge": object_schema(id="string", reading="number"),
        "GaugeMap": object_schema(gauges=map_of(ref("Gauge")), nextPageToken="string"),
    },
)

PINNED_SERVICES = [
    {"service": doc["name"], "api_version": "v1", "description": json.dumps(doc)}
    for doc in (DEPOT, METER)
]
