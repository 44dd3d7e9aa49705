"""The command line: build, check, query and export releases, and run the ready-made jobs."""

import argparse
import inspect
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from facetry.browse.export import export_csv
from facetry.browse.filters import Condition, Range
from facetry.browse.view import PAGE_SIZE, SortKey, View
from facetry.config.dialect import from_duckdb
from facetry.config.loading import load_configuration
from facetry.config.model import Configuration
from facetry.errors import ConfigError, FacetryError, RequestError
from facetry.operators.facets import MAX_PICK_LIST_VALUES
from facetry.plans import all_jobs
from facetry.release.build import plan_datasets, publish_release, summarize_release
from facetry.release.store import ReleaseStore
from facetry.session import build_session
from facetry.sources.scratch import temporary_scratch
from facetry.sources.tables import table_path, write_dataset


def _load_config_from_args(
    spark: SparkSession, args: argparse.Namespace
) -> Configuration:
    rewrite_sql = from_duckdb if args.dialect == "duckdb" else None
    return load_configuration(spark, args.config, args.data, args.base_dir, rewrite_sql)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a release and publish it."""
    store = ReleaseStore(spark, args.root)
    config = _load_config_from_args(spark, args)
    release = publish_release(
        store, args.release, config, args.force, warning_limit=args.warn_above
    )
    summarize_release(release).show(len(release.tables), truncate=False)
    for folder in store.unused_folders(args.release):
        print(f"left by an earlier run, and safe to delete: {folder}")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a configuration against its sources, without writing a release."""
    plan_datasets(_load_config_from_args(spark, args))
    print("The configuration is valid.")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one page of a published view as JSON lines, with its links filled in."""
    view = _load_published_view(spark, args)
    sort = [
        SortKey(key.removesuffix(":desc"), key.endswith(":desc")) for key in args.sort
    ]
    as_json = F.to_json(F.struct("*"))
    page = view.page(
        _parse_conditions(view, args.where), sort, args.page, args.page_size
    )
    for (line,) in view.with_links(page).select(as_json).collect():
        print(line)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all matching rows of a published view as sorted CSV files."""
    view = _load_published_view(spark, args)
    export_csv(view, _parse_conditions(view, args.where), args.to)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job and store its result."""
    job = all_jobs()[args.job]
    given = {"out_dir": args.output, "inbox": args.inbox, "list_path": args.list_path}
    options = {
        name: given[name] for name in inspect.signature(job).parameters if name in given
    }
    if lacking := [name for name, value in options.items() if value is None]:
        raise ConfigError(f"{args.job} needs --{lacking[0].replace('_', '-')}")
    result = job(spark, args.input, **options)
    if "inbox" in options:
        print(f"the table in {args.output} now has {result.count()} rows")
        return
    path = table_path(args.output, args.job)
    print(f"{write_dataset(result, path).count()} rows written to {path}")


def _load_published_view(spark: SparkSession, args: argparse.Namespace) -> View:
    release = ReleaseStore(spark, args.root).current(args.release)
    if release is None:
        raise RequestError(
            f"there is no finished release {args.release!r} in {args.root}"
        )
    return View.from_release(release, args.view)


def _parse_conditions(view: View, given: Sequence[Sequence[str]]) -> list[Condition]:
    terms, ranges = defaultdict(list), []
    for filter_id, term in given:
        if not isinstance(view.filter(filter_id), Range):
            terms[filter_id].append(term)
            continue
        try:
            low, high = (float(end) if end else None for end in term.split(":"))
        except ValueError as error:
            raise RequestError(f"a range is written LOW:HIGH, not {term!r}") from error
        ranges.append(Condition(filter_id, low=low, high=high))
    return [
        *ranges,
        *(Condition(filter_id, chosen) for filter_id, chosen in terms.items()),
    ]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("-v", "--verbose", action="store_true", help="log each stage")
    release = argparse.ArgumentParser(add_help=False)
    release.add_argument("-r", "--release", required=True, help="name of the release")
    release.add_argument(
        "--root", default=".", help="folder of all releases (default: here)"
    )
    documents = argparse.ArgumentParser(add_help=False)
    documents.add_argument(
        "-c", "--config", required=True, help="document of filters and views"
    )
    documents.add_argument("-d", "--data", required=True, help="document of datasets")
    documents.add_argument(
        "--base-dir", default="", help="where relative source paths start"
    )
    documents.add_argument(
        "--dialect",
        choices=["spark", "duckdb"],
        default="spark",
        help="SQL of labels and commands",
    )
    request = argparse.ArgumentParser(add_help=False)
    request.add_argument("--view", required=True, help="id of the view")
    request.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("FILTER", "TERM"),
        help="a term for a filter, LOW:HIGH for a range; one filter's terms are alternatives",
    )

    parser = argparse.ArgumentParser(prog="facetry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_")
        added = commands.add_parser(
            name, help=action.__doc__, parents=[common, *parents]
        )
        added.set_defaults(action=action)
        return added

    build = command(_build, release, documents)
    build.add_argument(
        "-f", "--force", action="store_true", help="replace an existing release"
    )
    build.add_argument(
        "--warn-above",
        type=int,
        default=MAX_PICK_LIST_VALUES,
        help="warn about pick lists with more values than this (default: %(default)s)",
    )
    command(_validate, documents)
    query = command(_query, release, request)
    query.add_argument("--sort", action="append", default=[], metavar="COLUMN[:desc]")
    query.add_argument("--page", type=int, default=1)
    query.add_argument("--page-size", type=int, default=PAGE_SIZE)
    command(_export, release, request).add_argument(
        "--to", required=True, help="a new folder"
    )
    run = command(_run)
    run.add_argument(
        "job", choices=sorted(all_jobs()), metavar="JOB", help="one of %(choices)s"
    )
    run.add_argument("input", help="folder of the job's input")
    run.add_argument(
        "output", help="folder for the result, and for all else that the job stores"
    )
    run.add_argument(
        "--inbox", help="folder of arriving files, for a job that follows one"
    )
    run.add_argument(
        "--list-path", help="text file of values, for a job that filters by one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("facetry").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark = build_session()
    try:
        with temporary_scratch(spark):
            args.action(spark, args)
    except FacetryError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
