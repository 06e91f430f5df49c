"""Analyze the schemas in service descriptions: their fields, their `$ref` graph and the impact of changes.

Spark parses the JSON and extracts each description's graph. A graph is no larger than its source document,
so it is traversed locally within the task instead of with one join per hop.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    min_by,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
    zeroifnull,
)

from restframe.functions import json_values as J
from restframe.functions import text
from restframe.functions.arrays import let, with_pushdown_barrier, unfold
from restframe.operators.catalog import (
    VERSION_KEYS,
    filter_valid_fetches,
    extract_schema_refs,
    with_method_specs,
)
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.reduce import top_n_per_key
from restframe.plans.tasks import Record, map_rows

# Maps scalar schema types to Spark SQL types. A field that is always null is stored as a string.
SCALAR_TYPES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "null": "string",
}

_VERSION_FIELDS = "service string, api_version string"
_DEFINITION_SCHEMA = """struct<
    `$ref`: string, type: string, properties: map<string, variant>, additionalProperties: variant, items: variant>"""


def flatten_schema_fields(descriptions: DataFrame) -> DataFrame:
    """Flatten each schema to one row per field, resolving `$ref`s to any depth.

    An unknown or circular `$ref` is not expanded and is typed as a variant.
    Each schema's inline fields are extracted once and joined to every path where that schema is expanded.
    """
    flattened = materialize(
        descriptions.select(*VERSION_KEYS, _schema_nodes("description").alias("nodes"))
    )
    inline_fields = flattened.select(*VERSION_KEYS, inline("nodes")).where(
        "ref IS NULL"
    )
    refs = flattened.select(
        *VERSION_KEYS,
        array_distinct("nodes.owner").alias("names"),
        F.filter("nodes", lambda node: node.ref.isNotNull()).alias("links"),
    )
    expansions = map_rows(
        refs,
        _expand_schema_refs,
        f"{_VERSION_FIELDS}, schema_name string, mount_path string, mount_depth int, owner string",
    )
    # A schema that is only an alias for another schema has no inline fields.
    expanded_fields = lookup_join(
        expansions, inline_fields, [*VERSION_KEYS, "owner"]
    ).where("owner IS NULL OR path IS NOT NULL")
    return expanded_fields.select(
        *VERSION_KEYS,
        "schema_name",
        concat_ws("", "mount_path", "path").alias("field_path"),
        (col("mount_depth") + zeroifnull("depth")).alias("depth"),
        coalesce("data_type", lit("variant")).alias("data_type"),
        col("owner").isNull().alias("is_cut"),
    )


def _data_type(definition: Column) -> Column:
    scalar_types = map_from_arrays(
        lit(list(SCALAR_TYPES)), lit(list(SCALAR_TYPES.values()))
    )
    declared_type = definition["type"]
    return (
        when(definition["$ref"].isNotNull(), None)
        .when((declared_type == "array") & definition["items"].isNotNull(), "array")
        .when((declared_type == "object") & definition.properties.isNotNull(), "struct")
        .when(
            (declared_type == "object") & definition.additionalProperties.isNotNull(),
            "map",
        )
        .otherwise(
            coalesce(try_element_at(scalar_types, declared_type), lit("variant"))
        )
    )


def _schema_nodes(description_column: str) -> Column:
    """Return the nodes defined inline in each schema as an array of struct(owner, path, depth, data_type, ref)."""

    def get_children(node: Column) -> Column:
        def build_child(segment: Column | str, value: Column) -> Column:
            return struct(
                node.owner,
                text.join(node.path, segment),
                node.depth + 1,
                J.get(value, as_type=_DEFINITION_SCHEMA),
            )

        definition = node.definition
        properties = transform(
            map_entries(definition.properties),
            lambda entry: build_child(text.join(".", entry["key"]), entry["value"]),
        )
        return let(
            _data_type(definition),
            lambda data_type: when(data_type == "struct", properties)
            .when(data_type == "array", array(build_child("[]", definition["items"])))
            .when(
                data_type == "map",
                array(build_child("{}", definition.additionalProperties)),
            ),
        )

    def describe_node(node: Column) -> Column:
        data_type = _data_type(node.definition)
        ref = node.definition["$ref"]
        return (
            node.dropFields("definition")
            .withField("data_type", data_type)
            .withField("ref", ref)
        )

    schemas = J.get(
        try_parse_json(description_column),
        "schemas",
        as_type=f"map<string,{_DEFINITION_SCHEMA}>",
    )
    roots = transform(
        map_entries(schemas),
        lambda root: struct(root["key"], lit(""), lit(0), root["value"]),
    )
    node_type = f"owner:string, path:string, depth:int, definition:{_DEFINITION_SCHEMA}"
    return transform(
        unfold(roots, get_children, node_type, J.depth_upper_bound(description_column)),
        describe_node,
    )


def _expand_schema_refs(description: Record) -> Iterator[Record]:
    """Yield a record for each root schema and every `$ref` under it. `owner` is None for unknown or circular refs."""
    refs_by_schema = {name: [] for name in description["names"]}
    for ref_node in description["links"]:
        refs_by_schema[ref_node["owner"]].append(ref_node)
    version = {key: description[key] for key in VERSION_KEYS}
    for root in refs_by_schema:
        stack = [(root, "$", 0, frozenset())]
        while stack:
            name, path, depth, ancestors = stack.pop()
            owner = name if name in refs_by_schema and name not in ancestors else None
            yield {
                **version,
                "schema_name": root,
                "mount_path": path,
                "mount_depth": depth,
                "owner": owner,
            }
            for ref_node in refs_by_schema.get(owner, ()):
                stack.append(
                    (
                        ref_node["ref"],
                        path + ref_node["path"],
                        depth + ref_node["depth"],
                        ancestors | {name},
                    )
                )


def _with_reference_graph(descriptions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return, per description, the schema names referenced by each schema (`graph`) and by each method (`uses`)."""

    def extract_method_refs(method: Column) -> Column:
        bodies = array(J.get(method.spec, "request"), J.get(method.spec, "response"))
        return struct(
            method.accessor.alias("accessor"),
            extract_schema_refs(to_json(bodies)).alias("names"),
        )

    graph = transform_values(
        J.members("doc", "schemas"),
        lambda _, schema: extract_schema_refs(to_json(schema)),
    )
    return with_method_specs(descriptions).select(
        *VERSION_KEYS,
        *extra_columns,
        graph.alias("graph"),
        transform("specs", extract_method_refs).alias("uses"),
    )


def _bfs_distances(
    graph: Mapping[str, Sequence[str]], start_nodes: Sequence[str]
) -> dict[str, int]:
    """Return the breadth-first distance to each reachable node, with `start_nodes` at distance 1."""
    distances, frontier, distance = {}, set(start_nodes), 1
    while frontier:
        distances.update(dict.fromkeys(frontier, distance))
        frontier = {
            target
            for node in frontier
            for target in graph.get(node, ())
            if target not in distances
        }
        distance += 1
    return distances


def compute_schema_usage(descriptions: DataFrame) -> DataFrame:
    """Compute each schema's number of reachable schemas, reference cycle group and number of dependent methods."""

    def summarize_usage(description: Record) -> Iterator[Record]:
        graph = description["graph"] or {}
        transitive_closure = {
            name: _bfs_distances(graph, targets).keys() & graph.keys()
            for name, targets in graph.items()
        }
        method_counts = Counter(
            name
            for method in description["uses"]
            for name in _bfs_distances(graph, method["names"])
        )
        for name, reachable in transitive_closure.items():
            yield {
                **{key: description[key] for key in VERSION_KEYS},
                "schema_name": name,
                "n_reached": len(reachable),
                "is_recursive": name in reachable,
                "cycle_group": min(
                    (other for other in reachable if name in transitive_closure[other]),
                    default=None,
                ),
                "n_methods": method_counts[name],
            }

    fields = "schema_name string, n_reached bigint, is_recursive boolean, cycle_group string, n_methods bigint"
    return map_rows(
        _with_reference_graph(descriptions),
        summarize_usage,
        f"{_VERSION_FIELDS}, {fields}",
    )


def find_impacted_methods(fetches: DataFrame) -> DataFrame:
    """Find methods that transitively depend on a schema that changed between a version's last two valid fetches."""

    def compute_impact(description: Record) -> Iterator[Record]:
        graph = description["graph"] or {}
        changed_schemas = set(description["changed"])
        for method in description["uses"]:
            changed_deps = [
                (hops, name)
                for name, hops in _bfs_distances(graph, method["names"]).items()
                if name in changed_schemas
            ]
            if changed_deps:
                distance, nearest = min(changed_deps)
                yield {
                    **{key: description[key] for key in VERSION_KEYS},
                    "accessor": method["accessor"],
                    "n_changed": len(changed_deps),
                    "nearest": nearest,
                    "distance": distance,
                }

    def extract_definitions(description_column: str) -> Column:
        serialized_schemas = J.get(
            try_parse_json(description_column), "schemas", as_type="map<string,string>"
        )
        return coalesce(serialized_schemas, create_map())

    last_two_fetches = top_n_per_key(
        filter_valid_fetches(fetches),
        VERSION_KEYS,
        [desc("fetched_at"), desc("fetch_id")],
        2,
    )
    revision_pairs = last_two_fetches.groupBy(*VERSION_KEYS).agg(
        min_by("description", "place").alias("description"),
        max_by("description", "place").alias("earlier"),
    )
    schema_diff = map_zip_with(
        extract_definitions("earlier"),
        extract_definitions("description"),
        lambda name, old, new: when(~J.equal(old, new), name),
    )
    changed_descriptions = (
        revision_pairs.where("earlier != description")
        .withColumn(
            "changed", with_pushdown_barrier(array_compact(map_values(schema_diff)))
        )
        .where(array_size("changed") > 0)
    )
    fields = "accessor string, n_changed bigint, nearest string, distance int"
    return map_rows(
        _with_reference_graph(changed_descriptions, "changed"),
        compute_impact,
        f"{_VERSION_FIELDS}, {fields}",
    )
