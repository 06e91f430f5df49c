"""Read API descriptions from files and look up the methods that a job uses."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    try_parse_json,
    xxhash64,
)

from restframe.functions import json_values as J
from restframe.functions import text, uris
from restframe.functions.typed import Definition
from restframe.operators.catalog import VERSION_KEYS, build_method_catalog
from restframe.sources import files


@dataclass(frozen=True)
class Method:
    """The API method metadata that a job needs to build its query plan.

    `find_methods` loads it from an API description, but it can also be constructed directly. `response` is
    the schema of the JSON response, or None if the method returns no JSON.
    """

    method_id: str
    url_template: str
    verb: str = "GET"
    data_wrapper: bool = False
    parameters: Mapping[str, Definition] = field(default_factory=dict)
    token_in: str | None = None
    request_token: str | None = "pageToken"
    response_token: str | None = "nextPageToken"
    items_field: str | None = None
    response: Definition | None = field(default_factory=dict)
    schemas: Mapping[str, Definition] = field(default_factory=dict)

    def address(self, arguments: Mapping[str, Column]) -> Column:
        """Build the request URI from the path arguments. The result is null if any of them is null."""
        return uris.expand(
            self.url_template + ("" if self.response is None else "?alt=json"),
            arguments,
        )

    def properties(self, definition: Definition | None) -> Mapping[str, Definition]:
        """Return a definition's properties, resolving its `$ref` if it has one."""
        if definition and "$ref" in definition:
            definition = self.schemas.get(definition["$ref"])
        return (definition or {}).get("properties", {})

    def resource_fields(self) -> list[str]:
        """Return the response fields that are arrays or maps of a named schema."""
        return [
            name
            for name, prop in self.properties(self.response).items()
            if "$ref" in get_element_definition(prop)
        ]

    @property
    def entries_field(self) -> str:
        """The name of the response field that contains a page's entries."""
        candidates = [self.items_field] if self.items_field else self.resource_fields()
        if len(candidates) != 1:
            raise ValueError(
                f"cannot tell where {self.method_id} keeps its entries; set items_field"
            )
        return candidates[0]

    @property
    def entries(self) -> Definition:
        """The definition of the entries array or map. Defaults to an untyped array if undeclared."""
        return self.properties(self.response).get(
            self.entries_field, {"type": "array", "items": {}}
        )


def get_element_definition(definition: Definition) -> Definition:
    """Return the definition of an array's items or a map's values, or {} for any other type."""
    if definition.get("type") == "array":
        return definition.get("items", {})
    if definition.get("type") == "object" and "properties" not in definition:
        return definition.get("additionalProperties", {})
    return {}


def find_methods(descriptions: DataFrame, *method_ids: str) -> list[Method]:
    """Look up methods by ID and return them in the order requested."""
    catalog = build_method_catalog(descriptions).where(
        col("method_id").isin(*method_ids)
    )
    methods_by_id = {
        method.method_id: method for method in collect_methods(catalog, descriptions)
    }
    missing_ids = [
        method_id for method_id in method_ids if method_id not in methods_by_id
    ]
    if missing_ids:
        raise ValueError(f"no description declares {', '.join(missing_ids)}")
    return [methods_by_id[method_id] for method_id in method_ids]


def collect_methods(catalog: DataFrame, descriptions: DataFrame) -> list[Method]:
    """Collect catalog rows to the driver as `Method`s. Filter the catalog to the required methods first."""
    schemas = J.get(try_parse_json("description"), "schemas", as_type="string")
    columns = "method_id url_template verb data_wrapper token_in request_token response_token items_field".split()
    with_schemas = catalog.join(
        descriptions.select(*VERSION_KEYS, schemas.alias("schemas")), VERSION_KEYS
    )
    return [
        Method(
            **{name: row[name] for name in columns},
            parameters=json.loads(row.parameters),
            response=json.loads(row.response_schema or "null"),
            schemas=json.loads(row.schemas or "{}"),
        )
        for row in with_schemas.selectExpr(
            *columns, "to_json(parameters) AS parameters", "response_schema", "schemas"
        ).collect()
    ]


def read_description_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read *.json files, including empty ones, using each modification time as the fetch time.

    Service and version come from the document, falling back to the file name SERVICE.VERSION.json.
    """
    listing = files.list_files(spark, folder).where(col("path").endswith(".json"))
    ranges = listing.selectExpr(
        "path",
        "string(modified_at) AS modified_at",
        "0L AS first_byte",
        "size_bytes AS n_bytes",
    )
    contents = files.with_content(ranges)
    parsed = contents.withColumn("body", text.from_utf8("content")).withColumn(
        "doc", J.parse_object("body")
    )
    name_pattern = r"([^/.]*)\.?([^/]*)\.json\z"
    return parsed.select(
        xxhash64("path", "modified_at").alias("fetch_id"),
        coalesce(
            J.string("doc", "name"), regexp_extract("path", name_pattern, 1)
        ).alias("service"),
        coalesce(
            J.string("doc", "version"), regexp_extract("path", name_pattern, 2)
        ).alias("api_version"),
        col("modified_at").cast("timestamp_ntz").alias("fetched_at"),
        lit(200).alias("status"),
        "body",
    )
