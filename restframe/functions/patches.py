"""Diff JSON objects into flat lists of paths, and rebuild nested JSON from those lists.

Objects are compared semantically: formatting is ignored, numbers are compared by value, and null is distinct
from missing. Nested objects are compared recursively, while arrays and scalars are treated as atomic values.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    create_map,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    map_values,
    map_zip_with,
    regexp_replace,
    repeat,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
    zip_with,
)

from restframe.functions import json_values as J
from restframe.functions import text
from restframe.functions.arrays import let, or_empty, unfold


def to_json_pointer(path: Column) -> Column:
    """Convert a path of member names to a JSON Pointer (RFC 6901)."""
    escaped = transform(
        path, lambda name: regexp_replace(regexp_replace(name, "~", "~0"), "/", "~1")
    )
    return text.join("/", array_join(escaped, "/"))


def _diff_documents(
    docs: Sequence[Column],
    is_branch: Callable[[Column], Column],
    max_depth: Column,
    null_is_absent: bool = False,
) -> Column:
    """Return struct(path, values) for each leaf member on which every pair of documents differs.

    `is_branch` takes a member's values and returns whether to recurse into it instead of reporting it.
    """

    def get_members(value: Column) -> Column:
        members = coalesce(J.members(value), create_map())
        return (
            map_filter(members, lambda _, member: ~is_variant_null(member))
            if null_is_absent
            else members
        )

    def zip_members(values: Column, n: int) -> Column:
        """Map each member name in the first `n` objects to an array of its values, one per object."""
        if n == 1:
            return transform_values(
                get_members(values[0]), lambda _, value: array(value)
            )
        null_padding = array_repeat(lit(None), n - 1)
        return map_zip_with(
            zip_members(values, n - 1),
            get_members(values[n - 1]),
            lambda _, acc, value: array_append(coalesce(acc, null_padding), value),
        )

    def all_distinct(serialized: Column) -> Column:
        return reduce(
            and_,
            (
                ~J.equal(serialized[a], serialized[b])
                for a, b in combinations(range(len(docs)), 2)
            ),
        )

    def get_children(node: Column) -> Column:
        diffs = map_filter(
            zip_members(node["values"], len(docs)),
            lambda _, values: let(
                transform(values, lambda value: to_json(value)), all_distinct
            ),
        )
        children = transform_values(
            diffs, lambda name, values: struct(array_append(node.path, name), values)
        )
        return when(is_branch(node["values"]), map_values(children))

    root = struct(array(), array(*docs))
    nodes = unfold(
        array(root),
        get_children,
        "path:array<string>, values:array<variant>",
        max_depth,
    )
    return F.filter(nodes, lambda node: ~is_branch(node["values"]))


def find_differences(base: Column, edited: Column, max_depth: Column) -> Column:
    """Return the entries of the minimal patch between two objects, as struct(path, values: [base, edited])."""
    return _diff_documents(
        [base, edited],
        lambda values: J.is_object(values[0]) & J.is_object(values[1]),
        max_depth,
    )


def find_conflicts(
    base: Column, edited: Column, remote: Column, max_depth: Column
) -> Column:
    """Return three-way merge conflicts as struct(path, values: [base, edited, remote]).

    A JSON null member is treated as deleted and reported as SQL null.
    """
    return _diff_documents(
        [base, edited, remote],
        lambda values: J.is_object(values[1]) & J.is_object(values[2]),
        max_depth,
        null_is_absent=True,
    )


def flatten_members(doc: Column, max_depth: Column) -> Column:
    """Return struct(path, value) for the root object (with an empty path) and its members at every depth."""

    def get_children(node: Column) -> Column:
        return transform(
            map_entries(J.members(node["value"])),
            lambda member: struct(
                array_append(node.path, member["key"]), member["value"]
            ),
        )

    return unfold(
        array(struct(array(), doc)),
        get_children,
        "path:array<string>, value:variant",
        max_depth,
    )


def unflatten_entries(entries: Column) -> Column:
    """Build a nested JSON object from struct(path, json) entries. A null `json` denotes an object.

    Sorting by path puts the entries in document order. Each entry closes the objects it does not share
    with the previous entry, then opens any remaining objects on its own path.
    """

    def get_open_path(entry: Column) -> Column:
        """Return the path of the innermost object still open after an entry is serialized."""
        return F.slice(
            entry.path, 1, array_size(entry.path) - entry.json.isNotNull().cast("int")
        )

    def serialize_entry(previous: Column, entry: Column) -> Column:
        open_path = or_empty(get_open_path(previous))
        segment_matches = zip_with(open_path, entry.path, lambda a, b: a.eqNullSafe(b))

        def serialize_suffix(prefix_len: Column) -> Column:
            num_to_close = array_size(open_path) - prefix_len
            names = transform(
                F.slice(entry.path, prefix_len + 1, array_size(entry.path)),
                lambda name: J.quote(name),
            )
            comma = when(previous.json.isNotNull() | (num_to_close > 0), ",").otherwise(
                ""
            )
            value = coalesce(entry.json, lit("{"))
            return text.join(
                repeat(lit("}"), num_to_close),
                comma,
                array_join(names, ":{"),
                ":",
                value,
            )

        return let(
            array_position(segment_matches, False).cast("int") - 1, serialize_suffix
        )

    def serialize_entries(sorted_entries: Column) -> Column:
        fragments = transform(
            sorted_entries,
            lambda entry, i: serialize_entry(get(sorted_entries, i - 1), entry),
        )
        num_unclosed = array_size(
            or_empty(get_open_path(try_element_at(sorted_entries, lit(-1))))
        )
        return text.join(
            "{", array_join(fragments, ""), repeat(lit("}"), num_unclosed), "}"
        )

    return let(sort_array(entries), serialize_entries)


def to_merge_patch(entries: Column) -> Column:
    """Convert the entries returned by `find_differences` to a JSON Merge Patch (RFC 7386)."""
    return unflatten_entries(
        transform(
            entries,
            lambda entry: struct(
                entry.path.alias("path"),
                coalesce(J.dump(entry["values"][1]), lit("null")).alias("json"),
            ),
        )
    )
