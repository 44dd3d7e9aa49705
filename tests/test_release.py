import json
import shutil
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from facetry.browse.export import export_csv, read_export
from facetry.browse.filters import Condition
from facetry.browse.view import View
from facetry.cli import main
from facetry.config.model import Configuration
from facetry.errors import ConfigError, ConstraintError, ReleaseExistsError
from facetry.operators.changes import ChangeFeed
from facetry.plans import catalog as catalog_jobs
from facetry.plans import locations, quality, taxonomy
from facetry.plans.sql import load_sql
from facetry.release.build import publish_release
from facetry.release.catalog import Catalog
from facetry.release.changing_table import MergeOnReadTable
from facetry.release.datasets import open_datasets
from facetry.release.documents import write_documents
from facetry.release.gate import run_quality_gate
from facetry.release.store import ReleaseStore
from facetry.release.tables import find_datasets
from facetry.sources.files import ManagedFolder
from facetry.sources.scratch import scratch_path
from facetry.sources.tables import read_source
from tests.example import CONFIG, DATA, EXAMPLES, example_with_override
from tests.support import to_multiset, connect_duckdb, make_df


def local(uri):
    return Path(urlparse(uri).path)


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, str(tmp_path / "releases"))


@pytest.fixture
def name(tmp_path):
    """Return a unique release name per test, since databases persist across tests."""
    return tmp_path.name


def build_arguments(root):
    config_args = ["-c", f"{EXAMPLES}/config.yaml", "-d", f"{EXAMPLES}/data.yaml"]
    config_args += ["--base-dir", str(EXAMPLES)]
    return ["build", "-r", "trial-1.0", "--root", str(root), *config_args]


@pytest.fixture(scope="module")
def example_root(session, tmp_path_factory):
    root = tmp_path_factory.mktemp("example releases")
    assert main(build_arguments(root)) == 0
    return root


def test_example_release_has_expected_tables(spark, example_root):
    def read_table(table):
        return spark.table(f"trial_1_0.{table}")

    assert to_multiset(read_table("harvest")) == to_multiset(
        [
            ("North1", "rye", "95", "210", "41", "kg", "dry", "41 kg"),
            ("north2", "oats", "101", "224", "380", "g", "dry", "380 g"),
            ("NORTH3", "rye", "88", "199", "2", "t", "flooded, twice", "2 t"),
        ]
    )
    assert to_multiset(read_table("view")) == to_multiset(
        [(1, "harvests", "harvest", "Field trial harvests", "harvest")]
    )
    assert to_multiset(read_table("view_filter_group")) == to_multiset(
        [
            (1, 1, "plot", "Plot", 1),
            (2, 1, "crop", "Crop", 2),
            (3, 1, "more", "More filters", 3),
        ]
    )
    assert to_multiset(read_table("view_filter").drop("query_columns")) == to_multiset(
        [
            (1, 1, "harvests_plot", "Plot", "select_list", None, 1, None, None, None),
            (2, 2, "harvests_crop", "Crop", "select_list", None, 1, None, None, None),
            (
                3,
                3,
                "harvests_variety",
                "Variety",
                "select",
                "exact",
                1,
                None,
                None,
                None,
            ),
            (4, 3, "harvests_sown", "Sown on day", "range", None, 2, 0.0, None, None),
        ]
    )
    targets = enumerate(["plot", "crop", "variety", "sown"], start=1)
    assert to_multiset(
        read_table("view_filter").select("view_filter_id", "query_columns")
    ) == to_multiset(
        (view_filter_id, f'{{"column":"{target}"}}')
        for view_filter_id, target in targets
    )
    assert read_table("view_filter_value").collect() == [
        (1, "North1", "north1", 1),
        (1, "north2", "north2", 2),
        (1, "NORTH3", "north3", 3),
        (2, "oats", "oats", 1),
        (2, "rye", "rye", 2),
    ]
    columns_df = read_table("view_column").select(
        "rank", "name", "label", "type", "sortable", "hidden"
    )
    assert to_multiset(columns_df) == to_multiset(
        [
            (1, "plot", "Plot", "link", False, False),
            (2, "crop", "Crop", "string", True, False),
            (3, "gen_yield", "Yield", "string", False, False),
            (4, "sown", "Sown", "string", True, False),
            (5, "cut", "Cut", "string", True, False),
            (6, "amount", "Amount", "string", True, True),
            (7, "unit", "Unit", "string", True, True),
            (8, "field_note", "Field note", "string", True, False),
        ]
    )
    assert read_table("release").collect() == [(f"{datetime.now(UTC):%Y-%m}", "v2")]
    assert [row.view_filter_id for row in read_table("filter_config").collect()] == [
        1,
        2,
        3,
        4,
    ]
    assert [row.column_rank for row in read_table("column_config").collect()] == list(
        range(1, 9)
    )


def test_example_release_has_zstd_files_and_documents(spark, example_root):
    folder = local(ReleaseStore(spark, str(example_root)).current("trial-1.0").folder)
    assert list((folder / "harvest.parquet").glob("*.zstd.parquet"))
    documents = {path.name: path.read_text() for path in folder.glob("[a-z]*.json")}
    assert documents.keys() == {"dataset-harvest.json", "view-harvests.json"}
    assert not any(":null" in text for text in documents.values())
    groups = json.loads(documents["view-harvests.json"])["filters"]
    assert [group["group_id"] for group in groups] == ["plot", "crop", "more"]
    assert groups[1]["filters"][0]["filter_values"] == [
        {"value": "oats", "label": "oats"},
        {"value": "rye", "label": "rye"},
    ]
    assert (
        json.loads(documents["dataset-harvest.json"])["columns"][-1]["label"]
        == "Gen yield"
    )


def test_cli_does_not_overwrite_existing_release(example_root, capsys):
    assert main(build_arguments(example_root)) == 1
    assert "exists" in capsys.readouterr().err


def test_cli_queries_and_exports(example_root, tmp_path, capsys):
    request_args = [
        "-r",
        "trial-1.0",
        "--root",
        str(example_root),
        "--view",
        "harvests",
    ]
    request_args += [
        "--where",
        "crop",
        "rye",
        "--where",
        "crop",
        "oats",
        "--where",
        "sown",
        "90:",
    ]
    assert (
        main(["query", *request_args, "--sort", "crop:desc", "--page-size", "1"]) == 0
    )
    row = json.loads(capsys.readouterr().out)
    assert (row["plot_href"], row["total_rows"]) == (
        "https://trials.example.org/plot/North1",
        2,
    )
    assert main(["export", *request_args, "--to", str(tmp_path / "out")]) == 0
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        part_file.read_text().splitlines()[0]
        == '"Plot","Crop","Yield","Sown","Cut","Field note"'
    )


def test_cli_runs_job(spark, typical_dir, tmp_path):
    assert main(["run", "catalog_views", typical_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "catalog_views.parquet")).count() == 7


def test_special_column_names_can_be_published_and_queried(
    spark, store, name, tmp_path
):
    names = [
        "a.b",
        "two words",
        "back`tick",
        "position",
        "value",
        "label",
        "facet",
        "count",
    ]
    (tmp_path / "odd.csv").write_text(
        "\n".join(",".join(row) for row in (names, "y" * 8, "x" * 8))
    )
    view_def = {"id": "v", "url_name": "v", "name": "V", "source": "odd", "columns": []}
    view_def |= {
        "include_remaining_columns": True,
        "filters": [{"filter_id": n} for n in names],
    }
    config = Configuration.from_documents(
        spark,
        {
            "filters": [{"id": n, "label": n, "type": "select_list"} for n in names],
            "views": [view_def],
        },
        [{"name": "odd", "path": str(tmp_path / "odd.csv")}],
    )
    release = publish_release(store, name, config)
    assert release.database.table("view_filter_value").count() == 16
    view = View.from_release(release, "v")
    page = view.page([Condition(column, ["y"]) for column in names])
    assert page.columns == ["_position", *names, "total_rows"]
    assert page.collect() == [(1, *"y" * 8, 1)]
    export_csv(view, [], str(tmp_path / "export"))
    assert to_multiset(read_export(view, str(tmp_path / "export"))) == to_multiset(
        [(1, *"x" * 8), (2, *"y" * 8)]
    )


def publish(store, name, row_counts, force=False):
    build = store.begin(name, force)
    for table, row_count in row_counts.items():
        build.add_dataset(table, store.spark.range(row_count))
    return store.publish(build)


def test_forced_publish_fully_replaces_old_release(store, name):
    other_release = publish(store, f"{name}_2", {"a": 7})
    old = publish(store, name, {"a": 1, "b": 2})
    with pytest.raises(ReleaseExistsError):
        store.begin(name)
    new = publish(store, name, {"b": 3, "c": 4}, force=True)
    assert {t: new.database.table(t).count() for t in new.database.names()} == {
        "b": 3,
        "c": 4,
    }
    assert not local(old.folder).exists()
    assert other_release.database.table("a").count() == 7


def test_forced_build_removes_own_files_and_reports_orphans(spark, tmp_path, capsys):
    args = [*build_arguments(tmp_path), "-r", "again"]
    orphan_dir = tmp_path / "again" / "build-000000-elsewhere"
    sibling_dir = tmp_path / "again-2"
    for folder in (orphan_dir, sibling_dir):
        folder.mkdir(parents=True)
    assert main(args) == main([*args, "-f"]) == 0
    current_dir = local(ReleaseStore(spark, str(tmp_path)).current("again").folder)
    assert (
        set(orphan_dir.parent.iterdir()) == {orphan_dir, current_dir}
        and sibling_dir.exists()
    )
    assert f"safe to delete: file:{orphan_dir}" in capsys.readouterr().out


def test_rejects_database_owned_by_another_store(spark, store, name, tmp_path):
    publish(store, name, {"a": 1})
    with pytest.raises(ConfigError, match="belongs to something else"):
        ReleaseStore(spark, str(tmp_path / "other")).begin(name, force=True)


@pytest.mark.parametrize("bad", ["", "..", "a/b", "/tmp"])
def test_rejects_path_traversal_in_release_name(store, bad):
    with pytest.raises(ConfigError):
        store.begin(bad)


@pytest.mark.parametrize("source_changes", [False, True])
def test_resumes_failed_build(spark, store, name, tmp_path, source_changes):
    shutil.copy(EXAMPLES / "harvest.csv", tmp_path)

    def run_build(sql_expr):
        extra_dataset = {"name": "extra", "path": "harvest.csv"}
        extra_dataset["create_columns"] = [{"name": "x", "command": sql_expr}]
        config = Configuration.from_documents(
            spark, CONFIG, [*DATA, extra_dataset], str(tmp_path)
        )
        return publish_release(ReleaseStore(spark, store.root), name, config)

    with pytest.raises(PySparkException):
        run_build("cast(crop AS int)")
    assert store.current(name) is None
    if source_changes:
        with open(tmp_path / "harvest.csv", "a") as source:
            source.write("South,rye,1,2,3,t,\n")
    release = run_build("cast(sown AS int)")
    assert (
        release.read("harvest").count()
        == release.read("extra").count()
        == 3 + source_changes
    )
    assert release.path_of("harvest").startswith(release.folder) == source_changes


def test_find_datasets_returns_only_complete_parquet_outputs(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "done.parquet"))
    (tmp_path / "torn.parquet").mkdir()
    for filename in ("single.parquet", "view-x.json", "_rejected.parquet"):
        (tmp_path / filename).touch()
    assert find_datasets(spark, str(tmp_path)).keys() == {"done", "single"}


def example_catalog(spark, config=CONFIG, data=DATA):
    configuration = Configuration.from_documents(spark, config, data, str(EXAMPLES))
    return Catalog(configuration, open_datasets(configuration))


def test_catalog_rejects_duplicate_keys(spark, tmp_path):
    catalog = example_catalog(
        spark, *example_with_override("config/views/0/filters/+", {"filter_id": "sown"})
    )
    with pytest.raises(ConstraintError, match="harvests_sown"):
        catalog.write(str(tmp_path), ["view_filter"])


def test_catalog_rejects_duplicate_value_label_pairs(spark, tmp_path):
    label_expr = "if(unit = 't', 'None', NULL)"
    catalog = example_catalog(
        spark, *example_with_override("config/filters/1/filter_labels", label_expr)
    )
    with pytest.raises(ConstraintError, match='"value":"rye","label":"None"'):
        catalog.write(str(tmp_path), ["view_filter_value"])


def test_warns_on_empty_and_oversized_select_lists(spark, typical_dir, caplog):
    catalog_jobs.precompute_filter_values(spark, typical_dir)
    assert "filter 'gen_review_flag' has no values" in caplog.text
    assert "filter 'element' has" in caplog.text and "'genus'" not in caplog.text


def test_large_select_list_is_published_complete_and_sorted(spark, store, name, caplog):
    config = Configuration.from_documents(spark, CONFIG, DATA, str(EXAMPLES))
    single_row_df = read_source(spark, str(EXAMPLES / "harvest.csv")).limit(1)
    plots = F.explode(F.sequence(F.lit(150_000), F.lit(1)).cast("array<string>"))
    scratch_dir = local(scratch_path(spark, "any")).parent
    sources = {"harvest": single_row_df.withColumn("plot", plots)}
    release = publish_release(store, name, config, sources=sources, warning_limit=500)
    document = json.loads((local(release.folder) / "view-harvests.json").read_text())
    plot_values, crop_values = (
        group["filters"][0]["filter_values"] for group in document["filters"][:2]
    )
    assert [entry["value"] for entry in plot_values] == sorted(
        map(str, range(1, 150_001))
    )
    assert crop_values == [{"value": "rye", "label": "rye"}]
    assert "has 150000 values, more than the 500" in caplog.text
    assert not list(scratch_dir.iterdir())


def test_document_ids_are_escaped_in_file_names(spark, tmp_path):
    rows = [("../a é*", 0, "{}"), ("", 0, "[]")]
    fragments_df = make_df(spark, "name string, place int, text string", rows)
    assert to_multiset(
        write_documents(fragments_df, str(tmp_path), "view")
    ) == to_multiset([("{}\n",), ("[]\n",)])
    filenames = {path.name for path in tmp_path.glob("[!.]*")}
    assert filenames == {"view-..%2Fa%20%C3%A9%2A.json", "view-.json"}


def test_large_document_is_written_in_order_across_partitions(
    spark, as_if_large, tmp_path, monkeypatch
):
    part_lengths = []
    original_remove = ManagedFolder.remove

    def spy_remove(folder):
        part_files = Path(folder.path).rglob("part-*")
        part_lengths.extend(
            len(part_file.read_text().split()) for part_file in part_files
        )
        original_remove(folder)

    monkeypatch.setattr(ManagedFolder, "remove", spy_remove)
    positions_df = spark.range(5000).selectExpr("id * 37 % 5000 AS place")
    fragments_df = positions_df.selectExpr(
        "'long' AS name", "place", "string(place) AS text"
    )
    [row] = write_documents(fragments_df, str(tmp_path), "view").collect()
    assert max(part_lengths) < 2500
    assert row.document == "".join(f"{position}\n" for position in range(5000))
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["view-long.json"]


def test_view_documents_contain_full_catalog_in_order(spark, as_if_large, awkward_dir):
    conn = connect_duckdb(awkward_dir)

    def fetch_expected(query_name, select_expr, order_by, view_id):
        query = f"SELECT {select_expr} FROM ({load_sql(query_name)}) WHERE view_id = '{view_id}'"
        return [
            value for (value,) in conn.sql(f"{query} ORDER BY {order_by}").fetchall()
        ]

    document_rows = catalog_jobs.write_view_documents(spark, awkward_dir).collect()
    assert len(document_rows) == 7
    for row in document_rows:
        assert row.group_ids == fetch_expected(
            "_view_groups", "group_id", "group_rank", row.view_id
        )
        assert row.filter_ids == fetch_expected(
            "_view_filters", "filter_id", "filter_no", row.view_id
        )
        assert row.column_names == fetch_expected(
            "_view_columns", "column_name", "rank", row.view_id
        )
        filters = [
            f for group in json.loads(row.document)["filters"] for f in group["filters"]
        ]
        values = [
            [f["filter_id"], entry["value"], entry["label"]]
            for f in sorted(filters, key=lambda f: f["filter_id"])
            for entry in f.get("filter_values", [])
        ]
        select_expr, order_by = "[filter_id, value, label]", "filter_id, value_rank"
        assert values == fetch_expected(
            "_pick_lists", select_expr, order_by, row.view_id
        )
        assert row.value_count == len(values)


def test_quality_gate_publishes_all_non_quarantined_rows(
    spark, awkward_dir, tmp_path, name
):
    quality.gate_genotype_release(spark, awkward_dir, str(tmp_path), name)
    quarantined_df = spark.read.parquet(f"{tmp_path}/genotype/gate_verdict=quarantined")
    accepted_rows = to_multiset(spark.table(f"{name}.genotype"))
    source_df = spark.read.parquet(f"{awkward_dir}/genotypes.parquet")
    assert accepted_rows and accepted_rows + to_multiset(
        quarantined_df.drop("reasons")
    ) == to_multiset(source_df)


def test_quality_gate_fails_on_missing_rows(spark, tmp_path):
    with pytest.raises(ConstraintError):
        run_quality_gate(
            spark.range(3),
            spark.range(2),
            {"odd": F.col("id") > 5},
            str(tmp_path / "gate"),
        )


def test_repaired_and_enriched_tables_are_written_in_full(spark, awkward_dir, tmp_path):
    locations.repair_location_bins(spark, awkward_dir, str(tmp_path))
    assert locations.repair_location_bins(spark, str(tmp_path)).isEmpty()
    lineages_df = taxonomy.taxon_lineages(spark, awkward_dir, str(tmp_path))
    ancestors = {row.taxon_id: row.taxonomy_ancestor for row in lineages_df.collect()}
    source_rows = spark.read.parquet(f"{awkward_dir}/genotypes.parquet").collect()
    expected = [(*row, ancestors.get(row.taxon_id)) for row in source_rows]
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/genotypes.parquet")
    ) == to_multiset(expected)


def test_table_preserves_changes_across_compactions_and_failed_writes(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ChangeFeed("key", order=("at",)))
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d")]
    table.create(make_df(spark, "key int, text string", initial_rows))
    schema = "key int, text string, at int, is_delete boolean"
    table.record(make_df(spark, schema, [(1, "new", 5, False), (2, None, 5, True)]))
    table.compact()
    late_df = make_df(
        spark, schema, [(1, "old", 4, False), (2, "back", 4, False), (9, None, 1, True)]
    )
    table.record(late_df)
    with pytest.raises(PySparkException):
        table.record(late_df.withColumn("at", F.col("text").cast("int")).repartition(2))
    expected = to_multiset([(1, "new", 5), (3, "d", None), (3, "d", None)])
    assert to_multiset(table.read()) == expected
    table.compact()
    assert not table.pending() and to_multiset(table.read()) == expected
    table.record(late_df)
    assert to_multiset(table.read()) == expected
