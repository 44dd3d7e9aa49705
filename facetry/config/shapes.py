"""Schemas (shapes) for configuration and dataset documents, and schema validation for drafts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.config.drafts import is_json, with_config
from facetry.frames import explode_variants, literal_lookup, alias_columns, record
from facetry.functions.arrays import missing_from, or_empty

_RULE_TYPE = """struct<
    json_type string, required array<string>, members map<string, string>, others string,
    min_size int, choices array<string>
>"""


def _object_shape(
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
    others: str | None = None,
) -> dict:
    """Build an object shape. ``others`` is the shape of additional attributes, if allowed."""
    members = {**(optional or {}), **required}
    return {
        "json_type": "object",
        "required": list(required),
        "members": members,
        "others": others,
    }


def _list_shape(element_shape: str, min_size: int = 0) -> dict:
    return {"json_type": "list", "others": element_shape, "min_size": min_size}


def _enum_shape(choices: Sequence[str]) -> dict:
    return {"json_type": "text", "choices": list(choices)}


def _text_attributes(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "text")


# (required, optional) attributes for each filter type, in addition to the common attributes.
FILTER_TYPES = {
    "select_list": (_text_attributes("filter_labels"), {}),
    "select": ({"match": "match"}, {}),
    "select_in": ({"match": "exact match"}, {}),
    "list_contains": ({}, {}),
    "range": ({}, {"min": "number", "max": "number"}),
    "location": ({"query_columns": "location columns", "regex": "text"}, {}),
}

# Required override attributes for each column type.
COLUMN_TYPES = {
    "string": (),
    "link": ("url",),
    "array-link": ("url", "delimiter"),
    "labelled-link": (),
}

_COMMON_FILTER_ATTRIBUTES = _text_attributes("id", "label") | {"type": "filter type"}
_OVERRIDE_ATTRIBUTES = {
    "type": "column type",
    "sortable": "flag",
    "hidden": "flag",
} | _text_attributes("label", "url", "delimiter")

# Shapes for every kind of value in the two documents. A subtype "a:b" takes precedence over "a"
# for objects whose type is b. Likewise, "entry:group" applies to filter entries that are groups.
SHAPES = {
    "anything": {},
    "text": {"json_type": "text"},
    "number": {"json_type": "number"},
    "flag": {"json_type": "flag"},
    "config_text": _object_shape(
        {"filters": "filters", "views": "views"}, {"columns": "overrides"}
    ),
    "filters": _list_shape("filter", min_size=1),
    "filter": _object_shape(_COMMON_FILTER_ATTRIBUTES, others="anything"),
    **{
        f"filter:{name}": _object_shape(
            _COMMON_FILTER_ATTRIBUTES | required,
            {"query_columns": "one column"} | optional,
        )
        for name, (required, optional) in FILTER_TYPES.items()
    },
    "filter type": _enum_shape(FILTER_TYPES),
    "match": _enum_shape(["exact", "prefix"]),
    "exact match": _enum_shape(["exact"]),
    "one column": _object_shape(_text_attributes("column")),
    "location columns": _object_shape(
        _text_attributes("region", "start", "end"), _text_attributes("strand", "bin")
    ),
    "views": _list_shape("view", min_size=1),
    "view": _object_shape(
        _text_attributes("id", "url_name", "name", "source")
        | {"filters": "entries", "columns": "columns"},
        {"include_remaining_columns": "flag"},
    ),
    "entries": _list_shape("entry"),
    "entry": _object_shape(_text_attributes("filter_id")),
    "entry:group": _object_shape(
        _text_attributes("group_id", "group_label") | {"filters": "group members"}
    ),
    "group members": _list_shape("group member", min_size=1),
    "group member": _object_shape(_text_attributes("filter_id")),
    "columns": _list_shape("column", min_size=1),
    "column": _object_shape(_text_attributes("name"), {"enabled": "flag"}),
    "overrides": _object_shape({}, others="view overrides"),
    "view overrides": _object_shape({}, others="override"),
    "override": _object_shape({}, _OVERRIDE_ATTRIBUTES),
    **{
        f"override:{name}": _object_shape(
            _text_attributes(*required), _OVERRIDE_ATTRIBUTES
        )
        for name, required in COLUMN_TYPES.items()
    },
    "column type": _enum_shape(COLUMN_TYPES),
    "data_text": _list_shape("dataset", min_size=1),
    "dataset": _object_shape(
        _text_attributes("name", "path"),
        _text_attributes("filter", "filter_column")
        | {"create_columns": "commands", "multiline": "flag"},
        others="anything",
    ),
    "commands": _list_shape("command"),
    "command": _object_shape(_text_attributes("name", "command"), others="anything"),
}

DOCUMENT_COLUMNS = ("config_text", "data_text")


def _max_depth(shape: str) -> int:
    """Return the maximum nesting depth of a shape, including its own level."""
    rules = [rule for name, rule in SHAPES.items() if name.partition(":")[0] == shape]
    child_shapes = {name for rule in rules for name in rule.get("members", {}).values()}
    child_shapes |= {rule["others"] for rule in rules if rule.get("others")}
    return 1 + max(map(_max_depth, child_shapes), default=0)


def check_shapes(drafts: DataFrame) -> DataFrame:
    """Validate each draft's documents and return ``(draft_id, document, accepted, problems)``.

    Each problem includes its JSON path, e.g. ``$.filters[2].match: missing``. Documents are
    exploded level by level into one row per node. Valid leaf nodes are dropped immediately,
    so only the problems are shuffled.
    """
    json_df = drafts.select(
        "draft_id",
        explode_variants(
            [
                {"document": F.lit(name), "text": F.col(name)}
                for name in DOCUMENT_COLUMNS
            ]
        ),
    )
    nodes_df = json_df.select(
        "draft_id",
        "document",
        *alias_columns(
            path=F.lit("$"),
            shape=F.col("document"),
            value=F.when(is_json(F.col("text")), F.try_parse_json("text")),
            problem=F.lit(None).cast("string"),
        ),
    )
    container_casts = {
        "members": F.col("value").try_cast("map<string, variant>"),
        "elements": F.col("value").try_cast("array<variant>"),
    }
    rule = _lookup_rule()
    problem = _check_value()
    next_level = F.inline(_expand_children())
    for _ in range(max(map(_max_depth, DOCUMENT_COLUMNS))):
        checked_df = (
            nodes_df.withColumns(container_casts)
            .withColumn("rule", rule)
            .withColumn("problem", problem)
        )
        nodes_df = checked_df.select("draft_id", "document", next_level)
    problems_df = nodes_df.groupBy("draft_id", "document").agg(
        F.sort_array(F.collect_list(F.concat_ws(": ", "path", "problem"))).alias(
            "problems"
        )
    )
    documents_df = drafts.select(
        "draft_id", F.explode(F.lit(list(DOCUMENT_COLUMNS))).alias("document")
    )
    return documents_df.join(problems_df, ["draft_id", "document"], "left").select(
        "draft_id",
        "document",
        *alias_columns(
            accepted=F.col("problems").isNull(), problems=or_empty(F.col("problems"))
        ),
    )


def _lookup_rule() -> Column:
    """Look up the ``SHAPES`` entry for a value, preferring its subtype over the base shape."""
    rules = literal_lookup(SHAPES, _RULE_TYPE)
    shape = F.col("shape")
    members = F.col("members")
    is_group = F.arrays_overlap(
        F.map_keys(members), F.lit(SHAPES["entry:group"]["required"])
    )
    subtype = F.when(shape == "entry", F.when(is_group, "group")).otherwise(
        members["type"].try_cast("string")
    )
    return F.coalesce(rules[F.concat(shape, F.lit(":"), subtype)], rules[shape])


def _check_value() -> Column:
    """Return a value's validation error, ignoring its children. An existing error is preserved."""
    value = F.col("value")
    rule = F.col("rule")
    elements = F.col("elements")
    scalar_type = F.schema_of_variant(value)
    json_type = (
        F.when(F.col("members").isNotNull(), "object")
        .when(elements.isNotNull(), "list")
        .when(scalar_type == "STRING", "text")
        .when(scalar_type == "BOOLEAN", "flag")
        .when(scalar_type == "VOID", "null")
        .otherwise("number")
    )
    is_valid_choice = F.array_contains(rule["choices"], value.try_cast("string"))
    return (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(value.isNull(), "not well-formed JSON, or an attribute is given twice")
        .when(
            json_type != rule["json_type"],
            F.concat(F.lit("expected "), rule["json_type"]),
        )
        .when(F.array_size(elements) < rule["min_size"], "must not be empty")
        .when(
            ~is_valid_choice,
            F.concat(F.lit("expected one of "), F.array_join(rule["choices"], ", ")),
        )
    )


def _expand_children() -> Column:
    """Expand a node into its error row if invalid, or else its children and missing attributes."""
    path = F.col("path")
    rule = F.col("rule")
    members = F.col("members")

    def build_node(json_path: Column, shape: Column, value: Column) -> Column:
        problem = F.when(shape.isNull(), "not allowed")
        return record(path=json_path, shape=shape, value=value, problem=problem)

    def build_error(json_path: Column, problem: Column) -> Column:
        return record(
            path=json_path, shape=F.lit(None), value=F.lit(None), problem=problem
        )

    def build_attribute_node(entry: Column) -> Column:
        shape = F.coalesce(rule["members"][entry["key"]], rule["others"])
        return build_node(F.concat_ws(".", path, entry["key"]), shape, entry["value"])

    def build_element_node(value: Column, index: Column) -> Column:
        return build_node(
            F.concat(path, F.lit("["), index, F.lit("]")), rule["others"], value
        )

    attribute_nodes = F.transform(F.map_entries(members), build_attribute_node)
    missing_attribute_errors = F.transform(
        missing_from(rule["required"], F.map_keys(members)),
        lambda name: build_error(F.concat_ws(".", path, name), F.lit("missing")),
    )
    return (
        F.when(
            F.col("problem").isNotNull(), F.array(build_error(path, F.col("problem")))
        )
        .when(
            rule["json_type"] == "object",
            F.concat(attribute_nodes, missing_attribute_errors),
        )
        .when(rule["json_type"] == "list", F.transform("elements", build_element_node))
    )


def find_filter_shape_problems(drafts: DataFrame) -> DataFrame:
    """Return ``(draft_id, filter_pos, attribute, problem)`` for filters invalid for their type.

    ``problem`` is ``missing``, ``forbidden`` or ``bad_value``. If a filter's type is unknown,
    only the attributes required by all filters are checked.
    """
    filters_df = with_config(
        drafts, "struct<filters array<map<string, string>>>"
    ).select("draft_id", F.posexplode("config.filters").alias("position", "given"))
    rules = literal_lookup(SHAPES, _RULE_TYPE)
    filter_def = F.col("given")
    rule = F.col("rule")
    attribute = F.col("attribute")
    filter_rules_df = filters_df.withColumn(
        "rule",
        F.coalesce(
            rules[F.concat(F.lit("filter:"), filter_def["type"])], rules["filter"]
        ),
    )
    attribute_names = or_empty(F.map_keys(filter_def))
    attributes_df = filter_rules_df.withColumn(
        "attribute", F.explode(F.array_union(attribute_names, rule["required"]))
    )

    attribute_rule = rules[F.coalesce(rule["members"][attribute], rule["others"])]
    keys = F.json_object_keys(filter_def[attribute])
    mismatched_keys = F.concat(
        missing_from(attribute_rule["required"], keys),
        missing_from(keys, F.map_keys(attribute_rule["members"])),
    )
    problem = (
        F.when(~F.array_contains(attribute_names, attribute), "missing")
        .when(attribute_rule.isNull(), "forbidden")
        .when(
            ~F.array_contains(attribute_rule["choices"], filter_def[attribute]),
            "bad_value",
        )
        .when(
            (attribute_rule["json_type"] == "object") & (F.size(mismatched_keys) > 0),
            "bad_value",
        )
    )
    return attributes_df.select(
        "draft_id",
        *alias_columns(
            filter_pos=F.col("position") + 1, attribute=attribute, problem=problem
        ),
    ).filter(F.col("problem").isNotNull())
