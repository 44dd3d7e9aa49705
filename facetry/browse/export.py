"""Export all matching rows of a view as sorted CSV files for download."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from facetry.browse.filters import Condition
from facetry.browse.view import SortKey, View
from facetry.frames import make_unique_name, alias_columns
from facetry.functions.text import column, null_if_empty
from facetry.operators.ordering import sort_balanced
from facetry.sources.tables import CSV_DIALECT

MAX_RECORDS_PER_FILE = 1_000_000

# Using a fixed line separator and quoting every field preserves line breaks inside values.
_EXPORT_DIALECT = CSV_DIALECT | {"header": "true", "lineSep": "\n", "quoteAll": "true"}

# Spark part file names contain the partition ID and a per-partition file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\.csv"


def _to_csv_fields(df: DataFrame) -> DataFrame:
    """Serialize nested values as JSON and replace empty strings with null for CSV output."""
    converted_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            converted_cols[field.name] = F.to_json(column(field.name))
        elif isinstance(field.dataType, StringType):
            converted_cols[field.name] = null_if_empty(column(field.name))
    return df.withColumns(converted_cols)


def _headers(view: View) -> list[str]:
    """Return the visible columns' labels, appending the column name to duplicate labels."""
    labels = {name: view.columns[name].label for name in view.visible}
    lowercase_labels = [label.lower() for label in labels.values()]
    return [
        label if lowercase_labels.count(label.lower()) == 1 else f"{label} ({name})"
        for name, label in labels.items()
    ]


def export_csv(
    view: View,
    conditions: Sequence[Condition],
    path: str,
    records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write the visible columns of the matching rows to ``path``, sorted by all of those columns.

    The output is sorted both within and across files.
    """
    sort_exprs = [SortKey(name).order() for name in view.visible]
    sorted_df = sort_balanced(_to_csv_fields(view.query(conditions)), sort_exprs).toDF(
        *_headers(view)
    )
    sorted_df.write.options(**_EXPORT_DIALECT, maxRecordsPerFile=records_per_file).csv(
        path
    )


def read_export(view: View, path: str) -> DataFrame:
    """Read an export of ``view``, adding each record's ``position`` across the files."""
    schema = _to_csv_fields(view.query()).schema
    reader = view.rows.sparkSession.read.options(**_EXPORT_DIALECT, multiLine=True)
    csv_schema = StructType(
        [
            StructField(label, f.dataType)
            for label, f in zip(_headers(view), schema, strict=True)
        ]
    )
    file_name = F.col("_metadata.file_name")
    file_indices = [
        F.regexp_extract(file_name, _PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    ]
    records_df = reader.csv(path, csv_schema, mode="FAILFAST").select(
        *[
            column(label).alias(name)
            for label, name in zip(csv_schema.names, schema.names)
        ],
        *alias_columns(
            _file=F.array(*file_indices), _line=F.monotonically_increasing_id()
        ),
    )
    # This unpartitioned window has one row per file, so it is no larger than Spark's file listing.
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        records_df.groupBy("_file")
        .count()
        .select(
            "_file", F.zeroifnull(F.sum("count").over(preceding_files)).alias("_offset")
        )
    )
    file_row_number = F.row_number().over(Window.partitionBy("_file").orderBy("_line"))
    position = (F.col("_offset") + F.col("_place")).alias(
        make_unique_name("position", schema.names)
    )
    numbered_df = records_df.withColumn("_place", file_row_number).join(
        offsets_df, "_file"
    )
    return numbered_df.select(position, *map(column, schema.names))
