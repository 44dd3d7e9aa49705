"""Release configuration model: three small DataFrames and their typed definitions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.errors import ConfigError
from facetry.frames import collect_metadata, literal_frame
from facetry.functions.arrays import or_empty
from facetry.sources import files
from facetry.sources.tables import read_table

FILTER_ENTRIES_SCHEMA = """array<struct<
    filter_id string, group_id string, group_label string, filters array<struct<filter_id string>>
>>"""
LISTED_COLUMNS_SCHEMA = "array<struct<name string, enabled boolean>>"
OVERRIDE_FIELDS = "label string, sortable boolean, hidden boolean, type string, url string, delimiter string"

DATASET_SCHEMA = """
    name string, path string, filter string, filter_column string, multiline boolean,
    create_columns array<struct<name string, command string>>
"""
FILTER_SCHEMA = """
    id string, label string, filter_type string, match_type string, filter_labels string,
    min_value double, max_value double, regex string,
    query_columns struct<
        column string, region string, start string, end string, strand string, bin string
    >
"""
VIEW_SCHEMA = f"""
    id string, list_pos int, url_name string, name string, source string,
    include_remaining_columns boolean, filters {FILTER_ENTRIES_SCHEMA}, listed_columns {LISTED_COLUMNS_SCHEMA},
    overrides array<struct<name string, {OVERRIDE_FIELDS}>>
"""

# Maps filter and view attributes in a document to their table column names, where they differ.
_COLUMN_NAMES = {
    "type": "filter_type",
    "match": "match_type",
    "min": "min_value",
    "max": "max_value",
    "columns": "listed_columns",
}
_ATTRIBUTE_NAMES = {name: attribute for attribute, name in _COLUMN_NAMES.items()}


def entry_filter_ids(entry: Column) -> Column:
    """Return the filter ids in a view's filter entry, which is a group or a standalone filter."""
    is_standalone = entry["group_id"].isNull() & (
        entry["filter_id"].isNotNull() | entry["filters"].isNull()
    )
    return F.when(is_standalone, F.array(entry["filter_id"])).otherwise(
        or_empty(entry["filters"]["filter_id"])
    )


@dataclass(frozen=True)
class DatasetDef:
    """A dataset definition: a source file or directory and the transformations applied to it.

    ``create_columns`` pairs each computed column's name with a Spark SQL expression. ``filter`` is
    the path to an allowlist of ``filter_column`` values. ``multiline`` applies to CSV sources.
    """

    name: str
    path: str
    create_columns: Sequence[tuple[str, str]] = ()
    filter: str | None = None
    filter_column: str | None = None
    multiline: bool = True


@dataclass(frozen=True)
class FilterDef:
    """A search filter definition, which views reference by id."""

    id: str
    filter_type: str
    label: str | None = None
    match_type: str | None = None
    filter_labels: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    regex: str | None = None
    query_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def target(self) -> str:
        """The column that the filter queries. Does not apply to location filters."""
        return self.query_columns.get("column", self.id)


@dataclass(frozen=True)
class ViewDef:
    """A view definition: source dataset, ordered filters and columns, and per-column overrides."""

    id: str
    source: str
    filter_ids: Sequence[str]
    listed_columns: Sequence[str]
    overrides: Mapping[str, Mapping[str, Any]]


@dataclass(frozen=True)
class Configuration:
    """The dataset, filter and view definitions of a release.

    The catalog is derived from the DataFrames. The typed definitions are collected lazily to build
    query plans from their paths and expressions. Relative paths are resolved against ``base_dir``.
    """

    dataset_rows: DataFrame
    filter_rows: DataFrame
    view_rows: DataFrame
    base_dir: str = ""

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load the ``dataset_defs``, ``filter_defs`` and ``view_defs`` tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "dataset_defs", DATASET_SCHEMA),
            read_table(spark, data_dir, "filter_defs", FILTER_SCHEMA),
            read_table(spark, data_dir, "view_defs", VIEW_SCHEMA),
            data_dir,
        )

    @classmethod
    def from_documents(
        cls,
        spark: SparkSession,
        config: Mapping,
        datasets: Sequence[Mapping],
        base_dir: str = "",
    ) -> Self:
        """Build a configuration from the two parsed documents, which must be structurally valid."""
        views = []
        for position, view in enumerate(config["views"]):
            overrides = config.get("columns", {}).get(view["id"], {})
            override_records = [
                {"name": name, **override} for name, override in overrides.items()
            ]
            views.append(
                dict(
                    _rename_keys(view, _COLUMN_NAMES),
                    list_pos=position,
                    overrides=override_records,
                )
            )
        filters = [
            _rename_keys(definition, _COLUMN_NAMES) for definition in config["filters"]
        ]
        return cls(
            literal_frame(spark, datasets, DATASET_SCHEMA),
            literal_frame(spark, filters, FILTER_SCHEMA),
            literal_frame(spark, views, VIEW_SCHEMA),
            base_dir,
        )

    def to_documents(self) -> tuple[dict, list]:
        """Convert the tables to the equivalent configuration and dataset documents."""
        views = [_rename_keys(view, _ATTRIBUTE_NAMES) for view in self._view_records]
        for view in views:
            del view["list_pos"], view["overrides"]
        config = {
            "filters": [
                _rename_keys(record, _ATTRIBUTE_NAMES)
                for record in self._filter_records
            ],
            "views": views,
            "columns": {view.id: view.overrides for view in self.views.values()},
        }
        return config, self._dataset_records

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the DataFrames belong to."""
        return self.view_rows.sparkSession

    @cached_property
    def datasets(self) -> dict[str, DatasetDef]:
        """The dataset definitions by name, with their paths resolved."""
        definitions = {}
        for record in self._dataset_records:
            commands = [
                (col["name"], col["command"])
                for col in record.get("create_columns", [])
            ]
            paths = {
                key: files.join(self.base_dir, record[key])
                for key in ("path", "filter")
                if key in record
            }
            definitions[record["name"]] = DatasetDef(
                **record | paths | {"create_columns": commands}
            )
        return definitions

    @cached_property
    def filters(self) -> dict[str, FilterDef]:
        """The filter definitions by id."""
        return {record["id"]: FilterDef(**record) for record in self._filter_records}

    @cached_property
    def views(self) -> dict[str, ViewDef]:
        """The view definitions by id, in display order."""
        definitions = {}
        for view in self._view_records:
            filter_ids = [
                member["filter_id"]
                for entry in view["filters"]
                for member in (
                    entry.get("filters", []) if "group_id" in entry else [entry]
                )
            ]
            overrides = {
                override["name"]: {
                    key: value for key, value in override.items() if key != "name"
                }
                for override in view["overrides"]
            }
            listed_columns = [column["name"] for column in view["listed_columns"]]
            definitions[view["id"]] = ViewDef(
                view["id"], view["source"], filter_ids, listed_columns, overrides
            )
        return definitions

    def check_filter_ids(self) -> None:
        """Raise a ``ConfigError`` if a view references an undefined filter."""
        for view in self.views.values():
            if unknown_ids := sorted(set(view.filter_ids) - self.filters.keys()):
                raise ConfigError(
                    f"view {view.id!r} names unknown filters: {unknown_ids}"
                )

    def offered_filters(
        self, filter_type: str | None = None
    ) -> list[tuple[ViewDef, FilterDef]]:
        """Return each view's ``(view, filter)`` pairs, optionally restricted to ``filter_type``."""
        self.check_filter_ids()
        return [
            (view, self.filters[filter_id])
            for view in self.views.values()
            for filter_id in view.filter_ids
            if filter_type in (None, self.filters[filter_id].filter_type)
        ]

    @cached_property
    def _dataset_records(self) -> list[dict]:
        return _collect_as_dicts(self.dataset_rows, "the list of datasets")

    @cached_property
    def _filter_records(self) -> list[dict]:
        return _collect_as_dicts(self.filter_rows, "the list of filters")

    @cached_property
    def _view_records(self) -> list[dict]:
        views = _collect_as_dicts(self.view_rows, "the list of views")
        return sorted(views, key=lambda view: view["list_pos"])


def _collect_as_dicts(df: DataFrame, description: str) -> list[dict]:
    """Collect rows to the driver as nested dictionaries, omitting null fields."""
    json_rows = collect_metadata(df.select(F.to_json(F.struct("*"))), description)
    return [json.loads(text) for (text,) in json_rows]


def _rename_keys(
    attributes: Mapping[str, Any], key_mapping: Mapping[str, str]
) -> dict[str, Any]:
    return {key_mapping.get(key, key): value for key, value in attributes.items()}
