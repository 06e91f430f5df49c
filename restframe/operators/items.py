"""Explode, decode, mask and flatten page entries, and check them for schema drift.

The operators take valid pages, as returned by `paging.parse_valid_pages`, and preserve their other columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_values,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from restframe.functions import json_values as J
from restframe.functions import typed
from restframe.functions.arrays import single_or_null, unfold
from restframe.operators.paging import PAGE_KEYS
from restframe.sources.descriptions import Method, get_element_definition


def explode_array(pages: DataFrame, field: str = "items") -> DataFrame:
    """Explode an array field into one row per element, with a zero-based `item_pos` and the variant `item`."""
    return pages.select(
        "*", posexplode(J.elements("page", field)).alias("item_pos", "item")
    ).drop("page", "body")


def explode_entries(pages: DataFrame, map_field: Column) -> DataFrame:
    """Explode pages with no known schema into one row per entry, with `entry_key` and the variant `item`.

    If `map_field` is not null, the entries are the key-value pairs of the object it names. Otherwise they
    are the elements of `items`, falling back to the page's only array, keyed by position.
    """

    def build_entry(key: Column, item: Column) -> Column:
        return struct(key.cast("string").alias("entry_key"), item.alias("item"))

    map_entries = F.map_entries(J.members(try_element_at(J.members("page"), map_field)))
    arrays = array_compact(
        map_values(J.get("page", as_type="map<string,array<variant>>"))
    )
    array_items = coalesce(J.elements("page", "items"), single_or_null(arrays))
    by_name = transform(
        map_entries, lambda entry: build_entry(entry["key"], entry["value"])
    )
    by_position = transform(
        array_items, lambda item, position: build_entry(position, item)
    )
    entries = when(map_field.isNotNull(), by_name).otherwise(by_position)
    return pages.select("*", inline(entries)).drop("page", "body")


def explode_typed_entries(
    pages: DataFrame, method: Method, fields: str | None = None
) -> DataFrame:
    """Return one row per entry, with `item` decoded using the method's schema and pruned to the `fields` mask.

    Array entries have `item_pos`; map entries also have `entry_key`.
    """
    if method.entries.get("type") == "array":
        entries = explode_array(pages, method.entries_field)
    else:
        map_entries = posexplode(J.members("page", method.entries_field)).alias(
            "item_pos", "entry_key", "item"
        )
        entries = pages.select("*", map_entries).drop("page", "body")
    mask = typed.parse_mask(fields).get(method.entries_field, {}) if fields else {}
    definition = get_element_definition(
        typed.prune_definition(method.entries, method.schemas, mask)
    )
    return entries.withColumn(
        "item", typed.decode(col("item"), definition, method.schemas)
    )


def apply_field_mask(
    pages: DataFrame, fields: str, items_field: str = "items"
) -> DataFrame:
    """Return one row per element, with its JSON in `masked`, pruned by a mask such as 'items(id,image/width)'.

    The `fields` column holds the request argument that applies the same mask server-side.
    """
    mask = typed.parse_mask(fields)
    if items_field not in mask:
        raise ValueError(f"the mask {fields!r} selects nothing from {items_field}")
    masked = typed.apply_mask(col("item"), mask[items_field])
    return explode_array(pages, items_field).withColumns(
        {"masked": masked, "fields": lit(build_fields_argument(fields))}
    )


def build_fields_argument(fields: str, response_token: str = "nextPageToken") -> str:
    """Format a field mask for a request, adding the page token so pagination continues past the first page."""
    return typed.format_mask({**typed.parse_mask(fields), response_token: {}})


def flatten_tree(pages: DataFrame, roots_field: str, children_field: str) -> DataFrame:
    """Flatten recursively nested resources of any depth into one row per object.

    The columns are the page keys, `node_path` (array positions, such as '2.0.1'), `depth`, `node_id`,
    `parent_node_id` and `n_descendants`. The input must not contain duplicate pages.
    """

    def extract_nodes(values: Column, parent_path: Column, parent_id: Column) -> Column:
        def build_node(value: Column, position: Column) -> Column:
            fields = (
                array_append(parent_path, position),
                J.string(value, "id"),
                parent_id,
            )
            return when(
                J.is_object(value), struct(*fields, J.elements(value, children_field))
            )

        return array_compact(transform(values, build_node))

    tree = unfold(
        extract_nodes(
            J.elements("page", roots_field), array().cast("array<int>"), lit(None)
        ),
        lambda parent: extract_nodes(parent.children, parent.path, parent.node_id),
        "path:array<int>, node_id:string, parent_node_id:string, children:array<variant>",
        J.depth_upper_bound("body"),
    )

    def build_postorder_key(node: Column, preorder_index: Column) -> Column:
        """Build a struct that sorts after all of the node's descendants and retains its preorder index."""
        return struct(
            array_append(node.path, 2**31 - 1),
            preorder_index.alias("opened"),
            node.alias("node"),
        )

    # In postorder, a node follows its descendants and all of its preorder predecessors except its ancestors,
    # so n_descendants = postorder index - preorder index + depth.
    preorder_nodes = sort_array(
        transform(tree, lambda node: node.dropFields("children"))
    )
    postorder_nodes = posexplode(
        sort_array(transform(preorder_nodes, build_postorder_key))
    ).alias("closed", "found")
    return pages.select(*PAGE_KEYS, postorder_nodes).selectExpr(
        *PAGE_KEYS,
        "array_join(cast(found.node.path AS array<string>), '.') AS node_path",
        "size(found.node.path) - 1 AS depth",
        "found.node.node_id",
        "found.node.parent_node_id",
        "bigint(closed - found.opened + size(found.node.path) - 1) AS n_descendants",
    )


def detect_schema_drift(pages: DataFrame, method: Method) -> DataFrame:
    """Count the entries' top-level fields by name and JSON type, and compare them with the declared schema."""
    declared_types = {
        name: "object" if "$ref" in definition else definition.get("type", "any")
        for name, definition in method.properties(
            get_element_definition(method.entries)
        ).items()
    }
    declared_type_map = map_from_arrays(
        lit(list(declared_types)).cast("array<string>"),
        lit(list(declared_types.values())).cast("array<string>"),
    )
    observed_fields = explode_array(pages, method.entries_field).select(
        "fetched_at", explode(J.members("item")).alias("member_name", "value")
    )
    field_counts = observed_fields.groupBy(
        "member_name", J.kind("value").alias("json_type")
    ).agg(count("*").alias("n"), F.min("fetched_at").alias("first_seen"))
    drift_status_sql = """
        CASE WHEN declared_type IS NULL THEN 'undeclared'
             WHEN json_type IN ('null', declared_type) OR declared_type = 'any' THEN 'ok'
             WHEN json_type = 'number' AND declared_type = 'integer' THEN 'ok'
             ELSE 'mismatch' END"""
    return field_counts.withColumn(
        "declared_type", try_element_at(declared_type_map, col("member_name"))
    ).select(
        "member_name",
        "json_type",
        "declared_type",
        expr(drift_status_sql).alias("verdict"),
        "n",
        "first_seen",
    )
