"""Build method and parameter catalogs from service descriptions.

`fetches` has the columns of the `description_fetches` table. `descriptions` has `service`, `api_version`
and `description` (JSON text), like `pinned_services`. Resources can be nested to any depth and are
traversed within each row, so parsing a description requires no shuffle.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    expr,
    from_json,
    get_json_object,
    inline,
    lit,
    map_entries,
    map_keys,
    map_values,
    map_zip_with,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    when,
)

from restframe.functions import json_values as J
from restframe.functions import mime, text
from restframe.functions.arrays import (
    flat_map,
    let,
    with_pushdown_barrier,
    or_empty,
    unfold,
)
from restframe.plans.ordered import highest, with_preceding_aggregates
from restframe.plans.reduce import max_row_per_key
from restframe.protocol import BODY_VERBS, UNVALIDATED_PARAMETERS, PAGE_TOKEN_NAMES

VERSION_KEYS = ["service", "api_version"]
FATAL_PROBLEMS = ("not_fetched", "not_json", "missing_root_field", "incomplete_method")

# Spark schemas for the subset of the description format that the catalog uses.
_RULES_TYPE = """map<string, struct<
    type: string, location: string, required: boolean, repeated: boolean, pattern: string, enum: array<string>>>"""
_SCHEMA_TYPE = "struct<`$ref`: string, properties: map<string, struct<type: string>>>"
_ROOT_TYPE = f"""struct<
    rootUrl: string, servicePath: string, batchPath: string, features: array<string>, parameters: {_RULES_TYPE},
    schemas: map<string, {_SCHEMA_TYPE}>>"""
_METHOD_TYPE = f"""struct<
    id: string, httpMethod: string, path: string, parameters: {_RULES_TYPE}, request: variant, response: variant,
    supportsMediaDownload: boolean, mediaUpload: map<string, variant>>"""
_SIGNATURE_TYPE = "struct<httpMethod: string, path: string, parameters: map<string, struct<required: boolean>>>"


def _literal_rules(**rules: dict) -> str:
    return f"from_json('{json.dumps(rules)}', '{_RULES_TYPE}')"


_FREE_RULES = _literal_rules(
    **dict.fromkeys(UNVALIDATED_PARAMETERS, {"type": "string", "location": "query"})
)
_BODY_RULES = _literal_rules(body={"type": "object"})
_MEDIA_RULES = _literal_rules(
    media_body={"type": "string"}, media_mime_type={"type": "string"}
)


def is_valid_fetch() -> Column:
    return col("status").eqNullSafe(200) & J.parse_object("body").isNotNull()


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Return successful fetches whose body is a JSON object, with the body renamed to `description`."""
    return fetches.where(is_valid_fetch()).selectExpr(
        *VERSION_KEYS, "fetch_id", "fetched_at", "body AS description"
    )


def get_latest_descriptions(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch for each service version."""
    return max_row_per_key(
        filter_valid_fetches(fetches), VERSION_KEYS, "fetched_at", "fetch_id"
    )


def with_method_specs(descriptions: DataFrame) -> DataFrame:
    """Add the parsed `doc` and `specs`, an array of struct(accessor, spec) for all methods at any depth."""

    def get_child_resources(parent: Column) -> Column:
        return transform(
            map_entries(J.members(parent.node, "resources")),
            lambda child: struct(
                text.join(parent.prefix, child["key"], "."), child["value"]
            ),
        )

    def get_resource_methods(resource: Column) -> Column:
        return transform(
            map_entries(J.members(resource.node, "methods")),
            lambda method: struct(
                concat(resource.prefix, method["key"]).alias("accessor"),
                method["value"].alias("spec"),
            ),
        )

    root = array(struct(lit(""), "doc"))
    resources = unfold(
        root,
        get_child_resources,
        "prefix:string, node:variant",
        J.depth_upper_bound("description"),
    )
    parsed = descriptions.withColumn(
        "doc", with_pushdown_barrier(J.parse_object("description"))
    )
    return parsed.withColumn(
        "specs", with_pushdown_barrier(flat_map(resources, get_resource_methods))
    )


def extract_schema_refs(compact_json: Column) -> Column:
    """Extract the distinct `$ref` strings, at any depth, from JSON text serialized by Spark."""
    literals = regexp_extract_all(
        compact_json, lit(rf'[{{,]"\$ref":({J.STRING_PATTERN})')
    )
    refs_json = text.join("[", array_join(array_distinct(literals), ","), "]")
    return or_empty(from_json(refs_json, "array<string>"))


def build_method_catalog(descriptions: DataFrame) -> DataFrame:
    """Return one row per method, with the metadata for validation, URL building, pagination and uploads.

    `parameters` maps each name to its effective rule: root-level rules override method-level rules, and
    `UNVALIDATED_PARAMETERS` override both. `token_in` is null unless the method supports pagination.
    """
    roots = with_method_specs(descriptions).selectExpr(
        *VERSION_KEYS, "specs", f"try_cast(doc AS {_ROOT_TYPE}) AS root"
    )
    service_metadata = roots.selectExpr(
        *VERSION_KEYS,
        f"try_cast(specs AS array<struct<accessor: string, spec: {_METHOD_TYPE}>>) AS specs",
        "root.rootUrl AS root_url",
        "root.servicePath AS service_path",
        "root.rootUrl || coalesce(root.batchPath, 'batch') AS batch_uri",
        "array_contains(root.features, 'dataWrapper') IS TRUE AS data_wrapper",
        f"{_merge_rules_sql('root.parameters', _FREE_RULES)} AS shared_rules",
        f"""map_filter(transform_values(root.schemas, (_, schema) -> {_paging_fields_sql("schema")}),
                       (_, shape) -> shape.token IS NOT NULL) AS page_shapes""",
    )
    methods = service_metadata.selectExpr("*", "inline(specs)").selectExpr(
        "*",
        f"{_resolve_path_locations_sql(_merge_rules_sql('spec.parameters', 'shared_rules'), 'spec.path')} AS parameters",
        f"{_body_paging_fields_sql('spec.request')} AS sent",
        f"{_body_paging_fields_sql('spec.response')} AS received",
        "(size(spec.mediaUpload) > 0) IS TRUE AS supports_upload",
    )
    catalog = methods.selectExpr(
        *VERSION_KEYS,
        "accessor",
        "spec.id AS method_id",
        "spec.httpMethod AS verb",
        "root_url || service_path AS base_url",
        "spec.path",
        "root_url || service_path || spec.path AS url_template",
        "batch_uri",
        "data_wrapper",
        "try_variant_get(spec.request, '$.$ref', 'string') AS request_ref",
        "try_variant_get(spec.response, '$.$ref', 'string') AS response_ref",
        "to_json(spec.response) AS response_schema",
        "spec.response IS NOT NULL AS has_response",
        f"(spec.httpMethod IN {BODY_VERBS}) IS TRUE AND spec.request IS NOT NULL AS accepts_body",
        "parameters",
        "received.token AS response_token",
        f"coalesce({_page_token_name_sql('parameters')}, sent.token) AS request_token",
        f"""CASE WHEN received.token IS NULL THEN NULL
                 WHEN {_page_token_name_sql("parameters")} IS NOT NULL THEN 'query'
                 WHEN sent.token IS NOT NULL THEN 'body' END AS token_in""",
        "received.items_field",
        "spec.supportsMediaDownload IS TRUE AS supports_download",
        "supports_upload",
        "if(supports_upload, root_url || 'upload/' || service_path || spec.path, NULL) AS upload_url",
        "try_cast(spec.mediaUpload.accept AS array<string>) AS upload_accept",
        "try_cast(spec.mediaUpload.maxSize AS string) AS max_bytes",
    )
    return catalog.withColumn(
        "max_bytes", when(col("supports_upload"), mime.size_in_bytes(col("max_bytes")))
    )


def _page_token_name_sql(map_expr: str) -> str:
    return f"get(array_intersect(array{PAGE_TOKEN_NAMES}, map_keys({map_expr})), 0)"


def _paging_fields_sql(schema: str) -> str:
    """Build SQL that returns the names of a schema's page token and items fields."""
    array_fields = f"map_keys(map_filter({schema}.properties, (_, declared) -> declared.type = 'array'))"
    return f"""struct(
        {_page_token_name_sql(f"{schema}.properties")} AS token,
        CASE WHEN map_contains_key({schema}.properties, 'items') THEN 'items'
             WHEN size({array_fields}) = 1 THEN {array_fields}[0] END AS items_field)"""


def _body_paging_fields_sql(definition: str) -> str:
    schema = f"try_cast({definition} AS {_SCHEMA_TYPE})"
    return f"if({schema}.`$ref` IS NULL, {_paging_fields_sql(schema)}, try_element_at(page_shapes, {schema}.`$ref`))"


def _merge_rules_sql(rules: str, overrides: str) -> str:
    return f"map_zip_with(coalesce({rules}, map()), coalesce({overrides}, map()), (_, a, b) -> coalesce(b, a))"


def _resolve_path_locations_sql(rules: str, path: str) -> str:
    """Build SQL that overrides the declared location with 'path' for parameters in the path template."""
    is_path_parameter = f"contains(replace({path}, '{{+', '{{'), '{{' || name || '}}')"
    return f"""transform_values({rules}, (name, rule) -> struct(
        rule.type AS type, if({is_path_parameter}, 'path', rule.location) AS location, rule.required AS required,
        rule.repeated AS repeated, rule.pattern AS pattern, rule.enum AS enum))"""


def build_parameter_catalog(methods: DataFrame) -> DataFrame:
    """Return one row per method and parameter, including the body and media parameters."""
    payload_rules = _merge_rules_sql(
        f"if(accepts_body, {_BODY_RULES}, NULL)",
        f"if(supports_upload, {_MEDIA_RULES}, NULL)",
    )
    rules = _merge_rules_sql(
        "parameters", _resolve_path_locations_sql(payload_rules, "path")
    )
    return methods.selectExpr(
        *VERSION_KEYS, "accessor", f"explode({rules}) AS (parameter, rule)"
    ).selectExpr(
        *VERSION_KEYS,
        "accessor",
        "parameter",
        r"regexp_replace(regexp_replace(parameter, r'[^\p{L}\p{N}]', '_'), r'\A(?!\p{L})', 'x') AS column_name",
        "coalesce(rule.type, 'string') AS param_type",
        "rule.location AS placement",
        "rule.required IS TRUE AS is_required",
        "rule.repeated IS TRUE AS is_repeated",
        "rule.pattern",
        "zeroifnull(array_size(rule.enum)) AS n_choices",
        "rule.enum AS choices",
    )


def count_description_errors(fetches: DataFrame) -> DataFrame:
    """Count errors per fetch and error type as (fetch_id, problem, n). Fetches without errors are omitted."""

    def count_methods(is_invalid: Callable[[Column], Column]) -> Column:
        return array_size(F.filter("specs", lambda method: is_invalid(method.spec)))

    def count_missing_fields(value: Column, *names: str) -> Column:
        return sum(J.string(value, name).isNull().cast("int") for name in names)

    def build_error_counts(**counts: Column) -> Column:
        return array(
            *(
                struct(lit(name).alias("problem"), n.alias("n"))
                for name, n in counts.items()
            )
        )

    doc = col("doc")
    schema_names = or_empty(
        map_keys(J.get(doc, "schemas", as_type="map<string,boolean>"))
    )
    errors = (
        when(~col("fetched"), build_error_counts(not_fetched=lit(1)))
        .when(doc.isNull(), build_error_counts(not_json=lit(1)))
        .otherwise(
            build_error_counts(
                missing_root_field=count_missing_fields(doc, "rootUrl", "servicePath"),
                incomplete_method=count_methods(
                    lambda spec: count_missing_fields(spec, "id", "httpMethod", "path")
                    > 0
                ),
                dangling_ref=array_size(
                    array_except(
                        extract_schema_refs(get_json_object("description", "$")),
                        schema_names,
                    )
                ),
                bad_max_size=count_methods(
                    lambda spec: let(
                        J.string(spec, "mediaUpload", "maxSize"),
                        mime.is_unreadable_size,
                    )
                ),
            )
        )
    )
    is_fetched = col("status").eqNullSafe(200)
    bodies = fetches.select(
        "fetch_id",
        is_fetched.alias("fetched"),
        when(is_fetched, col("body")).alias("description"),
    )
    error_counts = with_method_specs(bodies).select("fetch_id", inline(errors))
    return error_counts.where("n > 0").withColumn("n", col("n").cast("bigint"))


def count_invalid_patterns(descriptions: DataFrame) -> DataFrame:
    """Count distinct parameter patterns that are not valid Java regexes, as (fetch_id, 'bad_pattern', n)."""
    candidates = descriptions.where(col("description").contains('"pattern"'))
    pattern_expr = "explode(map_values(parameters).pattern) AS pattern"
    patterns = build_method_catalog(candidates).selectExpr(*VERSION_KEYS, pattern_expr)
    distinct_patterns = patterns.where("pattern IS NOT NULL").distinct()
    invalid_patterns = distinct_patterns.where(~text.is_valid_regex(col("pattern")))
    invalid_by_fetch = invalid_patterns.join(
        descriptions.select(*VERSION_KEYS, "fetch_id"), VERSION_KEYS
    )
    return invalid_by_fetch.groupBy(
        "fetch_id", lit("bad_pattern").alias("problem")
    ).agg(count("*").alias("n"))


def detect_method_changes(fetches: DataFrame) -> DataFrame:
    """Diff the methods of consecutive valid fetches and flag breaking changes.

    Fetches are sorted without their bodies, and only those whose hash changed are compared. Each body is
    joined to its comparisons (at most two) before parsing. Spark greatly underestimates the size of both the
    compressed bodies and the parsed methods, and would otherwise broadcast them through the driver.
    """
    hashed = (
        filter_valid_fetches(fetches)
        .withColumn("digest", sha2("description", 256))
        .drop("description")
    )
    order_cols = ["fetched_at", "fetch_id"]
    ordered = with_preceding_aggregates(
        hashed,
        VERSION_KEYS,
        order_cols,
        previous=highest(struct(*order_cols, "digest")),
    )
    changed_fetches = ordered.where("previous.digest != digest")
    comparison_sides = changed_fetches.withColumn(
        "side", explode(array("previous.fetch_id", "fetch_id"))
    )
    comparisons = comparison_sides.groupBy("side").agg(
        collect_list(struct(*VERSION_KEYS, "fetch_id")).alias("comparisons")
    )
    bodies = fetches.selectExpr("fetch_id AS side", "body AS description").join(
        comparisons.hint("shuffle_hash"), "side"
    )
    specs = with_method_specs(bodies).select("side", "comparisons", inline("specs"))
    signatures = specs.withColumn("signature", J.get("spec", as_type=_SIGNATURE_TYPE))
    methods = signatures.select("side", "accessor", "signature", inline("comparisons"))
    signature_pairs = methods.groupBy(*VERSION_KEYS, "fetch_id", "accessor").agg(
        expr("first(signature) FILTER (WHERE side != fetch_id)").alias("old"),
        expr("first(signature) FILTER (WHERE side = fetch_id)").alias("new"),
    )
    changes = signature_pairs.select(
        "*", inline(_diff_method(col("old"), col("new")))
    ).where("change IS NOT NULL")
    is_breaking = ~col("change").isin("added", "parameter_added")
    return changes.select(
        "fetch_id",
        "accessor",
        "change",
        "parameter",
        *VERSION_KEYS,
        is_breaking.alias("breaking"),
    )


def _diff_method(old: Column, new: Column) -> Column:
    def build_change(change_type: Column, parameter: Column = lit("")) -> Column:
        return struct(change_type.alias("change"), parameter.alias("parameter"))

    def diff_parameter(name: Column, old_rule: Column, new_rule: Column) -> Column:
        change_type = (
            when(new_rule.isNull(), "parameter_removed")
            .when(
                new_rule.required & ~old_rule.required.eqNullSafe(True),
                "parameter_required",
            )
            .when(old_rule.isNull(), "parameter_added")
        )
        return build_change(change_type, name)

    method_changes = array(
        build_change(when(~old.httpMethod.eqNullSafe(new.httpMethod), "verb_changed")),
        build_change(when(~old.path.eqNullSafe(new.path), "path_changed")),
    )
    old_rules, new_rules = (
        coalesce(signature.parameters, create_map()) for signature in (old, new)
    )
    return (
        when(old.isNull(), array(build_change(lit("added"))))
        .when(new.isNull(), array(build_change(lit("removed"))))
        .otherwise(
            concat(
                method_changes,
                map_values(map_zip_with(old_rules, new_rules, diff_parameter)),
            )
        )
    )
