"""Count the distinct values in the views' link columns, which are used to build URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.config.model import Configuration
from facetry.frames import literal_frame, union_all
from facetry.operators.facets import count_values
from facetry.release.datasets import open_datasets

_LINK_COLUMNS_SCHEMA = (
    "view_id string, source string, column_name string, url string, delimiter string"
)
_CELL_COUNTS_SCHEMA = "source string, column_name string, cell string, row_count bigint"


def count_link_cells(config: Configuration, link_type: str) -> DataFrame:
    """Return ``(view_id, column_name, url, delimiter, cell, row_count)`` for one link type.

    Hidden columns are excluded. Each dataset is scanned once, even if several views use it.
    """
    link_columns = [
        {"view_id": view.id, "source": view.source, "column_name": name, **override}
        for view in config.views.values()
        for name, override in view.overrides.items()
        if override.get("type") == link_type and not override.get("hidden")
    ]
    count_dfs = [literal_frame(config.spark, [], _CELL_COUNTS_SCHEMA)]
    for source, df in open_datasets(
        config, [link["source"] for link in link_columns]
    ).items():
        col_names = sorted(
            {link["column_name"] for link in link_columns if link["source"] == source}
        )
        value_counts_df = count_values(df, col_names).toDF(
            "column_name", "cell", "row_count"
        )
        count_dfs.append(value_counts_df.withColumn("source", F.lit(source)))
    settings_df = F.broadcast(
        literal_frame(config.spark, link_columns, _LINK_COLUMNS_SCHEMA)
    )
    return (
        union_all(count_dfs).join(settings_df, ["source", "column_name"]).drop("source")
    )
