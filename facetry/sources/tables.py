"""Readers and writers for Parquet, CSV and value lists. Writers never overwrite existing output."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from facetry.errors import ConfigError
from facetry.functions.csv_text import csv_fields
from facetry.sources import files
from facetry.sources.csv_records import read_records

DATASET_CODEC = "zstd"

# RFC 4180: quotes inside a quoted field are doubled, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MAX_HEADER_LINES = 100
_FORMAT_SUFFIX_PATTERN = re.compile(
    r"\.(?:(parquet)|(csv)(?:\.(?:gz|bz2|zst|deflate|lz4|snappy))?)/*$"
)


@contextmanager
def _translate_path_not_found(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ConfigError(f"nothing found at {path}") from error


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return files.join(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, inferring the schema if none is given."""
    path = table_path(data_dir, name)
    with _translate_path_not_found(path):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_source(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a file, folder or glob as Parquet or (optionally compressed) CSV, by its extension."""
    suffix = _FORMAT_SUFFIX_PATTERN.search(path.lower())
    if suffix is None:
        raise ConfigError(
            f"{path} is neither Parquet (.parquet) nor CSV (.csv, .csv.gz, ...)"
        )
    with _translate_path_not_found(path):
        return (
            spark.read.parquet(path) if suffix[1] else read_csv(spark, path, multiline)
        )


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings and empty fields as null.

    Quoted line endings are preserved. Column names are deduplicated with ``distinct_names``. A
    mismatched header or a record with the wrong number of fields fails the job.

    In multiline mode, Spark's built-in reader cannot split files and does not preserve quoted
    line breaks when files use different line endings. Any input other than a single small file
    therefore goes through ``read_records``, at the cost of an extra pass. Disabling ``multiline``
    avoids that pass, unless the header has duplicate or blank names.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline)
    header = reader.csv(path).first()
    if header is None:
        raise ConfigError(f"{path} has no header")
    names = distinct_names(header)
    if names == list(header) and (not multiline or _is_single_small_file(spark, path)):
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in names])
        )
        line_sep = _detect_line_separator(spark, path) if multiline else None
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", lineSep=line_sep
        )

    fields = F.col("fields")
    is_header = F.col("is_header")
    valid = F.when(is_header, fields == F.lit(list(header))).otherwise(
        F.size(fields) == len(names)
    )
    error_msg = F.format_string(
        "in %s, a record does not suit the header: %s", "file", "text"
    )
    records = read_records(spark, path).withColumn("fields", csv_fields(F.col("text")))
    validated_fields = F.when(~valid, F.raise_error(error_msg)).when(
        ~is_header, F.array(fields)
    )
    rows = records.select(F.explode(validated_fields).alias("fields"))
    return rows.select(
        [fields[position].alias(name) for position, name in enumerate(names)]
    )


def distinct_names(header: Sequence[str | None]) -> list[str]:
    """Return a unique column name for each header field.

    Blank names become ``column<position>``. Case-insensitive duplicates get ``_1``, ``_2``, etc.
    """
    names: dict[str, str] = {}
    for position, raw_name in enumerate(header):
        base = raw_name if raw_name and raw_name.strip() else f"column{position}"
        candidates = (f"{base}_{suffix}" if suffix else base for suffix in count())
        name = next(name for name in candidates if name.lower() not in names)
        names[name.lower()] = name
    return list(names.values())


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def _is_single_small_file(spark: SparkSession, path: str) -> bool:
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    sizes = _list_files(spark, [path]).select("length").take(2)
    return len(sizes) == 1 and sizes[0].length <= max_partition_bytes


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the first unquoted line separator in a small file."""
    lines = spark.read.text(path, lineSep="\n").take(_MAX_HEADER_LINES)
    unquoted = re.sub(r'"[^"]*"', "", "".join(f"{line}\n" for (line,) in lines))
    return re.search(r"\r\n?|\n", unquoted)[0]


def read_value_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file into the column ``entry``."""
    with _translate_path_not_found(path):
        return spark.read.text(path).select(F.col("value").alias("entry"))


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write zstd Parquet to a new path and return a DataFrame backed by the written files."""
    df.write.parquet(path, compression=DATASET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint_files(spark: SparkSession, paths: list[str]) -> int | None:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten.

    Only paths, sizes and modification times are hashed; file contents are not read.
    """
    listing = _list_files(spark, paths)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
