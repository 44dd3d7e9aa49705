"""Views, which expose a dataset to users through a set of filters and columns."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from facetry.browse.batch.counts import count_requests
from facetry.browse.batch.pages import first_pages
from facetry.browse.filters import Condition, Filter, Location, bind_filter
from facetry.config.model import Configuration, FilterDef
from facetry.errors import RequestError
from facetry.frames import all_of, collect_metadata, make_unique_name
from facetry.functions.links import array_links, fill_url, labelled_link
from facetry.functions.text import column
from facetry.operators.facets import facet_value_as_string
from facetry.operators.ordering import add_row_numbers
from facetry.release.catalog import resolve_view_columns
from facetry.release.datasets import open_datasets
from facetry.release.store import Release

PAGE_SIZE = 50

# Pages up to this position use a top-k query, where each task retains at most k rows. Deeper pages
# require a full sort of the matching rows.
MAX_TOP_K_POSITION = 10_000


class SortKey(NamedTuple):
    """A column to sort by. Nulls come last in either direction."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        """Return the sort expression."""
        sort_col = column(self.name)
        return (
            sort_col.desc_nulls_last() if self.descending else sort_col.asc_nulls_last()
        )


@dataclass(frozen=True)
class View:
    """A dataset with its filter definitions, keyed by ID, and its ordered column settings.

    Set ``trust_bins`` only if the stored coordinate bins are known to be correct, as location
    searches then use them for file skipping.
    """

    id: str
    rows: DataFrame
    definitions: Mapping[str, FilterDef]
    columns: Mapping[str, Row]
    trust_bins: bool = False

    @classmethod
    def from_config(cls, config: Configuration, view_id: str) -> Self:
        """Build a view over its source dataset, as it would appear in a release."""
        if view_id not in config.views:
            raise RequestError(f"there is no view {view_id!r}")
        source = config.views[view_id].source
        datasets = open_datasets(config, [source])
        definitions = {
            f.id: f for view, f in config.offered_filters() if view.id == view_id
        }
        columns_df = resolve_view_columns(
            config.view_rows.filter(F.col("id") == view_id), datasets
        )
        return cls(
            view_id, datasets[source], definitions, _index_columns_by_name(columns_df)
        )

    @classmethod
    def from_release(cls, release: Release, view_id: str) -> Self:
        """Load a view from the catalog of a published release."""
        view_row = release.read("view").filter(F.col("id") == view_id).first()
        if view_row is None:
            raise RequestError(f"there is no view {view_id!r}")
        in_view = F.col("view_id") == view_row.view_id
        groups_df = release.read("view_filter_group").filter(in_view)
        filters_df = release.read("view_filter").join(
            groups_df, "view_filter_group_id", "left_semi"
        )
        definitions = [
            FilterDef(
                id=row.id.removeprefix(f"{view_id}_"),
                filter_type=row.filter_type,
                match_type=row.match_type,
                regex=row.regex,
                query_columns=json.loads(row.query_columns),
            )
            for row in collect_metadata(filters_df, "the view's list of filters")
        ]
        columns = _index_columns_by_name(release.read("view_column").filter(in_view))
        return cls(
            view_id,
            release.read(view_row.source),
            {f.id: f for f in definitions},
            columns,
        )

    @property
    def visible(self) -> list[str]:
        """The names of the columns that are shown by default, in order."""
        return [
            c.name
            for c in self.columns.values()
            if c.enable_by_default and not c.hidden
        ]

    def filter(self, filter_id: str) -> Filter:
        """Return the filter with the given ID, bound to the dataset's schema."""
        if filter_id not in self.definitions:
            raise RequestError(
                f"view {self.id!r} does not offer the filter {filter_id!r}"
            )
        return bind_filter(self.definitions[filter_id], self.rows.schema)

    def query(
        self, conditions: Sequence[Condition] = (), columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows matching all conditions. ``columns`` defaults to the visible columns."""
        predicates = []
        for condition in conditions:
            filter_ = self.filter(condition.filter_id)
            predicates.append(filter_.predicate(condition))
            if self.trust_bins and isinstance(filter_, Location):
                predicates.append(filter_.bin_predicate(condition))
        output_cols = [self._shown(name).name for name in columns or self.visible]
        return self.rows.filter(all_of(predicates)).select(*map(column, output_cols))

    def page(
        self,
        conditions: Sequence[Condition] = (),
        sort: Sequence[SortKey] = (),
        number: int = 1,
        size: int = PAGE_SIZE,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return one page of ``query``, with ``position`` prepended and ``total_rows`` appended.

        Page numbers start at 1. The output columns act as tiebreakers, so pages neither overlap
        nor skip rows.
        """
        if number < 1 or size < 1:
            raise RequestError("a page's number and size must be positive")
        for key in sort:
            if not self._shown(key.name).sortable:
                raise RequestError(f"view {self.id!r} cannot be sorted by {key.name!r}")
        output_cols = list(columns or self.visible)
        sort_cols = {key.name for key in sort}
        sort_keys = [
            *sort,
            *[SortKey(name) for name in output_cols if name not in sort_cols],
        ]
        sort_exprs = [key.order() for key in sort_keys]
        matches_df = self.query(
            conditions, list(dict.fromkeys(key.name for key in sort_keys))
        )

        position_col = make_unique_name("position", matches_df.columns)
        page_end = number * size
        if page_end <= MAX_TOP_K_POSITION:
            row_number = F.row_number().over(Window.orderBy(*sort_exprs)).cast("bigint")
            numbered_df = (
                matches_df.orderBy(*sort_exprs)
                .limit(page_end)
                .withColumn(position_col, row_number)
            )
        else:
            numbered_df = add_row_numbers(matches_df, sort_exprs, position_col)
        total_rows = (
            matches_df.agg(F.count("*"))
            .scalar()
            .alias(make_unique_name("total_rows", output_cols))
        )
        page_df = numbered_df.filter(
            F.col(position_col).between(page_end - size + 1, page_end)
        )
        return page_df.select(
            position_col, *map(column, output_cols), total_rows
        ).orderBy(position_col)

    def with_links(self, rows: DataFrame) -> DataFrame:
        """Add a ``<name>_href`` column for each link column in a ``query`` or ``page`` result.

        It holds a single URL or, for array links, one URL per non-empty element of the cell.
        """
        hrefs = {}
        for name in (name for name in rows.columns if name in self.columns):
            settings = self.columns[name]
            cell = facet_value_as_string(rows, name)
            match settings.type:
                case "link":
                    hrefs[name] = fill_url(F.lit(settings.url), cell)
                case "array-link":
                    links = array_links(
                        F.lit(settings.url), cell, F.lit(settings.delimiter)
                    )
                    hrefs[name] = links["href"]
                case "labelled-link":
                    hrefs[name] = labelled_link(cell)["href"]
        return rows.select(
            "*", *[href.alias(f"{name}_href") for name, href in hrefs.items()]
        )

    def count_requests(self, conditions: DataFrame) -> DataFrame:
        """Return ``(request_id, filter_count, row_count)`` for a table of logged conditions."""
        return count_requests(
            self.rows, list(map(self.filter, self.definitions)), conditions
        )

    def first_pages(
        self, conditions: DataFrame, id_column: str, size: int = PAGE_SIZE
    ) -> DataFrame:
        """Return ``(request_id, position, id, total_rows)`` for each logged request's first page.

        A request's ``sort_column`` is ignored unless the view lets users sort by it.
        """
        sortable_cols = [
            c.name for c in self.columns.values() if c.sortable and not c.hidden
        ]
        filters = list(map(self.filter, self.definitions))
        return first_pages(
            self.rows, filters, conditions, sortable_cols, id_column, size
        )

    def _shown(self, name: str) -> Row:
        if name not in self.columns:
            raise RequestError(f"view {self.id!r} has no column {name!r}")
        if self.columns[name].hidden:
            raise RequestError(f"the column {name!r} is hidden in view {self.id!r}")
        return self.columns[name]


def _index_columns_by_name(columns: DataFrame) -> dict[str, Row]:
    rows = collect_metadata(columns, "the view's list of columns")
    return {row.name: row for row in sorted(rows, key=lambda row: row.rank)}
