"""Parse the two JSON documents of saved configurations (drafts) with explicit schemas.

A drafts DataFrame has ``draft_id``, ``config_text`` and ``data_text`` columns. Each row is
self-contained, so any number of drafts can be parsed, flattened and audited without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.config.model import (
    DATASET_SCHEMA,
    FILTER_ENTRIES_SCHEMA,
    LISTED_COLUMNS_SCHEMA,
    OVERRIDE_FIELDS,
    entry_filter_ids,
)
from facetry.frames import alias_columns
from facetry.functions.arrays import first_where

CONFIG_SCHEMA = f"""struct<
    filters array<struct<id string, type string, query_columns map<string, string>>>,
    views array<struct<
        id string, url_name string, source string,
        filters {FILTER_ENTRIES_SCHEMA}, columns {LISTED_COLUMNS_SCHEMA}
    >>,
    columns map<string, map<string, struct<{OVERRIDE_FIELDS}>>>
>"""
DATA_SCHEMA = f"array<struct<{DATASET_SCHEMA}>>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is
    parsed as both an object member and an array element; no trailing content is valid in both.
    """
    object_json = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    array_json = F.concat(F.lit("["), text, F.lit("]"))
    is_closed = F.from_json(object_json, "closed boolean", _STRICT_JSON)["closed"]
    return F.coalesce(is_closed & (F.json_array_length(array_json) == 1), F.lit(False))


def parse_document(text: Column, schema: str) -> Column:
    """Parse JSON with a struct or array ``schema``; null if malformed or of the wrong root type."""
    opening_bracket = r"\[" if schema.startswith("array") else r"\{"
    is_parseable = text.rlike(rf"\A\s*{opening_bracket}") & is_json(text)
    return F.when(is_parseable, F.from_json(text, schema, _STRICT_JSON))


def prevent_inlining(column: Column) -> Column:
    """Wrap a ``select`` expression so the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(column))


def with_config(drafts: DataFrame, schema: str = CONFIG_SCHEMA) -> DataFrame:
    """Add a ``config`` column parsed from ``config_text``, with null where parsing fails."""
    return drafts.withColumn(
        "config", prevent_inlining(parse_document(F.col("config_text"), schema))
    )


def parse_drafts(drafts: DataFrame) -> DataFrame:
    """Parse drafts into ``(draft_id, config, datasets)``, with null for unparseable documents."""
    datasets = prevent_inlining(parse_document(F.col("data_text"), DATA_SCHEMA))
    return with_config(drafts).select("draft_id", "config", datasets.alias("datasets"))


def unreadable_drafts(drafts: DataFrame) -> DataFrame:
    """Return the ``draft_id`` of each draft whose ``config_text`` is not a valid JSON object."""
    parsed_df = with_config(drafts, "struct<nothing string>")
    return parsed_df.filter(F.col("config").isNull()).select("draft_id")


def flatten_filters(drafts: DataFrame) -> DataFrame:
    """Return one row per filter reference in each view, with its ranks, group, type and target."""
    views_df = with_config(drafts).select(
        "draft_id",
        "config.filters",
        F.posexplode("config.views").alias("view_pos", "view"),
    )
    entries_df = views_df.select(
        "*", F.posexplode("view.filters").alias("group_pos", "entry")
    )
    filters_df = entries_df.select(
        "*",
        F.posexplode(entry_filter_ids(F.col("entry"))).alias("filter_pos", "filter_id"),
    )
    definition = first_where(F.col("filters"), "id", F.col("filter_id"))
    return filters_df.select(
        "draft_id",
        *alias_columns(
            view_rank=F.col("view_pos") + 1,
            group_rank=F.col("group_pos") + 1,
            filter_rank=F.col("filter_pos") + 1,
            view_id=F.col("view.id"),
            group_id=F.coalesce("entry.group_id", "entry.filter_id"),
            filter_id=F.col("filter_id"),
            filter_type=definition["type"],
            target=F.coalesce(definition["query_columns"]["column"], definition["id"]),
        ),
    )
