"""Build a release's JSON documents: one per dataset and one per view, with null fields omitted.

Each document is represented as *fragments*, ``(name, place, text)`` rows that are streamed to its
file sorted by ``place``. This avoids holding an entire pick list in a single row.
"""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.config.model import Configuration
from facetry.frames import literal_frame, alias_columns, record
from facetry.functions.arrays import or_empty
from facetry.release.catalog import Catalog
from facetry.release.datasets import describe_columns
from facetry.sources import files

# Matches just after a pick list's opening bracket in a view template. It cannot match inside a
# JSON string, where the quotes would be escaped.
_FILTER_VALUES_SPLIT_PATTERN = r'(?<=,"filter_values":\[)'


def _collect_by_rank(rank_column: str, item: Column) -> Column:
    """Collect a group's items into an array sorted by rank. Ranks must be unique per group."""
    items = F.collect_list(record(rank=F.col(rank_column), item=item))
    return F.array_sort(
        items, lambda a, b: F.signum(a["rank"] - b["rank"]).cast("int")
    )["item"]


def build_dataset_documents(
    config: Configuration, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one JSON fragment per dataset with its definition and default column settings."""
    column_struct = record(
        name=F.col("column_name"),
        label=F.col("label"),
        type=F.lit("string"),
        sortable=F.lit(True),
        hidden=F.lit(False),
    )
    columns_df = (
        describe_columns(config, datasets)
        .groupBy(F.col("dataset").alias("name"))
        .agg(_collect_by_rank("position", column_struct).alias("columns"))
    )
    metadata_df = config.dataset_rows.join(columns_df, "name")
    return metadata_df.select(
        "name", *alias_columns(place=F.lit(0), text=F.to_json(F.struct("*")))
    )


def build_view_documents(catalog: Catalog, values_df: DataFrame) -> DataFrame:
    """Return JSON fragments for each view with its ordered groups, filters, values and columns.

    ``values_df`` is the ``view_filter_value`` table. Each of its rows becomes a fragment, and the
    view's JSON template is split at the points where they are inserted.
    """
    template_parts = F.posexplode(
        F.split("outline", _FILTER_VALUES_SPLIT_PATTERN)
    ).alias("index", "text")
    parts_df = _build_document_templates(catalog, values_df).select(
        "name", "lists", template_parts
    )
    next_filter_id = F.get("lists", F.col("index"))
    part_sort_key = record(
        is_last=F.isnull(next_filter_id), filter=next_filter_id, rank=F.lit(0)
    )
    value_sort_key = record(
        is_last=F.lit(False), filter=F.col("view_filter_id"), rank=F.col("rank")
    )
    value_json = F.concat_ws(
        "", F.when(F.col("rank") > 1, ","), F.to_json(F.struct("value", "label"))
    )
    view_lookup_df = F.broadcast(catalog.filters.select("view_filter_id", "view"))
    return parts_df.select("name", part_sort_key.alias("place"), "text").union(
        values_df.join(view_lookup_df, "view_filter_id").select(
            "view", value_sort_key, value_json
        )
    )


def _build_document_templates(catalog: Catalog, values_df: DataFrame) -> DataFrame:
    """Return each view's JSON with empty pick lists, plus their sorted filter IDs in ``lists``."""
    value_counts_df = values_df.groupBy("view_filter_id").agg(
        F.count("*").alias("value_count")
    )
    is_pick_list = F.col("filter_type") == "select_list"
    filter_struct = F.struct(
        "filter_id",
        "rank",
        "label",
        F.col("filter_type").alias("type"),
        F.col("match_type").alias("match"),
        "min",
        "max",
        F.from_json("query_columns", "map<string, string>").alias("query_columns"),
        "regex",
        F.when(is_pick_list, F.zeroifnull("value_count")).alias("value_count"),
        F.when(is_pick_list, F.array()).alias("filter_values"),
    )
    filters_df = (
        catalog.filters.join(value_counts_df, "view_filter_id", "left")
        .groupBy("view_filter_group_id")
        .agg(
            _collect_by_rank("rank", filter_struct).alias("members"),
            F.collect_list(F.when(is_pick_list, F.col("view_filter_id"))).alias(
                "lists"
            ),
        )
    )
    group_struct = record(
        group_id=F.col("id"),
        group_label=F.col("label"),
        rank=F.col("rank"),
        filters=or_empty(F.col("members")),
    )
    groups_df = (
        catalog.groups.join(filters_df, "view_filter_group_id", "left")
        .groupBy("view_id")
        .agg(
            _collect_by_rank("rank", group_struct).alias("groups"),
            F.sort_array(F.flatten(F.collect_list("lists"))).alias("lists"),
        )
    )
    settings = [
        "name",
        "rank",
        "label",
        "type",
        "sortable",
        "hidden",
        "url",
        "delimiter",
    ]
    column_struct = F.struct(*settings, F.col("enable_by_default").alias("enabled"))
    columns_df = catalog.columns.groupBy("view_id").agg(
        _collect_by_rank("rank", column_struct).alias("columns")
    )
    document = F.struct(
        "id",
        "url_name",
        "name",
        "source",
        F.col("include_remaining_columns")
        .eqNullSafe(True)
        .alias("include_remaining_columns"),
        or_empty(F.col("groups")).alias("filters"),
        or_empty(F.col("columns")).alias("columns"),
    )
    views_df = catalog.views.join(groups_df, "view_id", "left").join(
        columns_df, "view_id", "left"
    )
    return views_df.select(
        F.col("id").alias("name"), "lists", F.to_json(document).alias("outline")
    )


def write_documents(fragments_df: DataFrame, out_dir: str, kind: str) -> DataFrame:
    """Write each document to ``<kind>-<name>.json`` and return a DataFrame that reads them back.

    Fragments are range-partitioned, sorted and written in parallel. Each document's part files
    are then concatenated.
    """
    spark = fragments_df.sparkSession
    staging = files.ManagedFolder(spark, out_dir, "_staging")
    staging_path = files.join(staging.path, kind)
    # Hex-encode names to avoid path escaping. The prefix keeps an empty name from becoming null.
    keyed_df = fragments_df.withColumn("name", F.concat(F.lit("x"), F.hex("name")))
    partitioned_df = keyed_df.repartitionByRange("name", "place")
    sorted_df = partitioned_df.sortWithinPartitions("name", "place").drop("place")
    sorted_df.write.partitionBy("name").option("maxRecordsPerFile", 0).text(
        staging_path, "none"
    )

    paths = []
    for partition in files.list_names(spark, staging_path, prefix="name=x"):
        name = bytes.fromhex(partition.removeprefix("name=x")).decode()
        paths.append(files.join(out_dir, f"{kind}-{quote(name, safe='')}.json"))
        part_files = files.list_part_files(spark, files.join(staging_path, partition))
        staging.concatenate(f"{kind}/{partition}", part_files, paths[-1])
    staging.remove()
    if not paths:
        return literal_frame(spark, [], "document string")
    return spark.read.text(paths, wholetext=True).toDF("document")
