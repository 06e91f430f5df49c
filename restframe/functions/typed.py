"""Decode JSON values into typed columns using their declared schema, and apply field masks."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    printf,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from restframe.functions import json_values as J
from restframe.functions import text
from restframe.functions.arrays import let

Definition = Mapping[str, Any]
Mask = dict[str, "Mask"]

_SCALAR_READERS = {
    "string": J.string,
    "integer": J.integer,
    "number": J.number,
    "boolean": J.boolean,
}


def decode(
    value: Column, definition: Definition, schemas: Mapping[str, Definition]
) -> Column:
    """Decode a variant to the type declared by `definition`. Values with a mismatched JSON type become null.

    The type is never inferred from the data. Fields without a fixed schema remain variants: fields of
    type `any`, objects without declared properties, unresolved `$ref`s and recursive references.
    """

    def decode_at(
        value: Column,
        path: tuple[str, ...],
        definition: Definition,
        seen_refs: frozenset[str],
    ) -> Column:
        declared_type = definition.get("type")
        ref = definition.get("$ref")
        if ref is not None:
            can_expand = ref in schemas and ref not in seen_refs
            return (
                decode_at(value, path, schemas[ref], seen_refs | {ref})
                if can_expand
                else J.get(value, *path)
            )
        if declared_type in _SCALAR_READERS:
            return _SCALAR_READERS[declared_type](value, *path)
        if declared_type == "null":
            return lit(None).cast("string")
        if declared_type == "array" and "items" in definition:
            return transform(
                J.elements(value, *path),
                lambda x: decode_at(x, (), definition["items"], seen_refs),
            )
        if declared_type == "object" and definition.get("properties"):
            fields = definition["properties"].items()
            decoded = (
                decode_at(value, (*path, name), field_def, seen_refs).alias(name)
                for name, field_def in fields
            )
            return when(J.is_object(value, *path), struct(*decoded))
        if (
            declared_type == "object"
            and "additionalProperties" in definition
            and "properties" not in definition
        ):
            value_def = definition["additionalProperties"]
            return transform_values(
                J.members(value, *path),
                lambda _, v: decode_at(v, (), value_def, seen_refs),
            )
        return J.get(value, *path)

    return decode_at(value, (), definition, frozenset())


def prune_definition(
    definition: Definition, schemas: Mapping[str, Definition], mask: Mask
) -> Definition:
    """Prune a definition to the fields in `mask`, including inside arrays, so it decodes to a narrower type."""
    seen_refs = set()
    while mask and definition.get("$ref") in schemas.keys() - seen_refs:
        seen_refs.add(definition["$ref"])
        definition = schemas[definition["$ref"]]
    if not mask or "*" in mask:
        return definition
    if "items" in definition:
        return {
            **definition,
            "items": prune_definition(definition["items"], schemas, mask),
        }
    if "properties" in definition:
        pruned_properties = {
            name: prune_definition(prop, schemas, mask[name])
            for name, prop in definition["properties"].items()
            if name in mask
        }
        return {**definition, "properties": pruned_properties}
    return definition


def parse_mask(fields: str) -> Mask:
    """Parse a field mask such as 'items(id,image/width),kind' into a tree. An empty subtree selects all fields."""
    paths, prefixes = [], [()]
    for name, delimiter in re.findall(r"([^(),]*)([(),]|\Z)", fields):
        path = (*prefixes[-1], *(segment.strip() for segment in name.split("/")))
        if delimiter == "(":
            prefixes.append(path)
        elif name.strip():
            paths.append(path)
        if delimiter == ")":
            prefixes.pop()
        if not prefixes:
            break
    if len(prefixes) != 1 or not paths or not all(all(path) for path in paths):
        raise ValueError(f"malformed field mask: {fields!r}")
    mask: Mask = {}
    for path in paths:
        if not any(path[:length] in paths for length in range(1, len(path))):
            node = mask
            for name in path:
                node = node.setdefault(name, {})
    return mask


def format_mask(mask: Mask) -> str:
    """Serialize a mask to the format expected by the `fields` parameter."""

    def flatten_paths(node: Mask) -> list[str]:
        return [
            path
            for name, submask in node.items()
            for path in (
                [f"{name}/{subpath}" for subpath in flatten_paths(submask)]
                if submask
                else [name]
            )
        ]

    return ",".join(flatten_paths(mask))


def apply_mask(value: Column, mask: Mask) -> Column:
    """Serialize the fields in `mask` to JSON. Arrays keep their length; scalars in place of objects become null."""
    if not mask or "*" in mask:
        return to_json(value)

    def project_object(obj: Column) -> Column:
        selected_fields = (
            text.join(J.quote(lit(name)), ":", apply_mask(J.get(obj, name), submask))
            for name, submask in mask.items()
        )
        return when(
            J.is_object(obj), text.join("{", concat_ws(",", *selected_fields), "}")
        ).otherwise("null")

    def project(variant: Column) -> Column:
        elements = J.elements(variant)
        elements_json = array_join(
            transform(coalesce(elements, array(variant)), project_object), ","
        )
        return when(
            variant.isNotNull(),
            printf(when(elements.isNull(), "%s").otherwise("[%s]"), elements_json),
        )

    return let(value, project)
