import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from facetry.config.model import DatasetDef
from facetry.errors import ConfigError
from facetry.plans import assays
from facetry.release.datasets import open_dataset
from facetry.session import run_concurrently
from facetry.sources.deliveries import read_delivery
from facetry.sources.files import exists
from facetry.sources.scratch import (
    materialize,
    scratch_path,
    get_shared_dir,
    temporary_scratch,
)
from facetry.sources.tables import read_source, write_dataset
from facetry.sources.versions import VersionStore
from tests.support import to_multiset, settings

HEADER = ",".join(assays.HEADER)


def test_csv_columns_are_read_as_strings(spark, tmp_path):
    path = tmp_path / "a.CSV.gz"
    path.write_bytes(
        gzip.compress(b'n,note\n007,"say ""x"",\nthen go"\n,""\n 1 ,back\\\n')
    )
    df = read_source(spark, str(path))
    assert df.dtypes == [("n", "string"), ("note", "string")]
    assert to_multiset(df) == to_multiset(
        [("007", 'say "x",\nthen go'), (None, None), (" 1 ", "back\\")]
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_strips_bom_and_crlf_line_endings(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_bytes("a,b\r\n#1,x\r\n\r\n2,y\r\n".encode("utf-8-sig"))
    df = read_source(spark, str(tmp_path / "a.csv"), multiline)
    assert df.columns == ["a", "b"] and to_multiset(df) == to_multiset(
        [("#1", "x"), ("2", "y")]
    )


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_preserves_line_endings_in_quoted_fields(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(
        line_end.join(["a,b", '"x\r\ny",1', '2,"\n\r"', ""]).encode()
    )
    assert to_multiset(read_source(spark, str(tmp_path / "a.csv"))) == to_multiset(
        [("x\r\ny", "1"), ("2", "\n\r")]
    )


def test_duplicate_and_blank_header_names_are_made_unique(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,A,,a_1,a\n1,2,3,4,5\n")
    df = read_source(spark, str(tmp_path / "*.csv"))
    assert df.columns == ["a", "A_1", "column2", "a_1_1", "a_2"]
    assert df.collect() == [tuple("12345")]
    (tmp_path / "b.csv").write_text("a,A,,a_1,b\n")
    with pytest.raises(PySparkException, match="does not suit the header"):
        read_source(spark, str(tmp_path / "*.csv")).collect()


def test_large_csv_is_read_correctly_when_split_inside_quoted_fields(spark, tmp_path):
    rng = random.Random(7)
    path = tmp_path / "in" / "large.csv"
    field_values = [
        "x",
        "a,b",
        '"',
        "\r\n",
        '",\n,"',
        "\n\n",
        'two\n""lines""',
        "long\r\n" * 200,
    ]
    rows = [
        rng.choices(field_values, [9] * 7 + [1], k=len(assays.HEADER))
        for _ in range(150)
    ]
    path.parent.mkdir()
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([assays.HEADER, *rows])
        file.write('5" pipe,b,c,d,e,f,g\n' * 3)
    rows += [['5" pipe', *"bcdefg"]] * 3
    partition_conf = {
        "maxPartitionBytes": "700",
        "openCostInBytes": "700",
        "maxPartitionNum": "6",
    }
    with settings(
        spark,
        {f"spark.sql.files.{key}": value for key, value in partition_conf.items()},
    ):
        assert to_multiset(read_source(spark, str(path))) == to_multiset(rows)
        assert to_multiset(
            read_delivery(spark, str(path), assays.HEADER).records.drop("file")
        ) == to_multiset(rows)


def test_csv_with_extra_fields_fails_instead_of_dropping_them(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Py4JJavaError):
        read_source(spark, str(tmp_path / "a.csv")).collect()


def test_write_dataset_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "a.parquet")
    write_dataset(spark.range(2), path)
    with pytest.raises(AnalysisException):
        write_dataset(spark.range(3), path)


def test_dataset_is_filtered_by_allowlist(spark, as_if_large, tmp_path):
    source_path = str(tmp_path / "a.parquet")
    allowlist_path = tmp_path / "keep.txt"
    spark.range(300).selectExpr("id % 3 AS n").write.parquet(source_path)
    allowlist_path.write_text(" 1 \r\n\n1\n02\n")
    df = open_dataset(
        spark, DatasetDef("a", source_path, [("m", "n + 1")], str(allowlist_path), "n")
    )
    assert to_multiset(df) == to_multiset([(1, 2)] * 100)
    with pytest.raises(ConfigError, match="no column 'N'"):
        open_dataset(spark, DatasetDef("a", source_path, [], str(allowlist_path), "N"))


@pytest.fixture
def delivery(tmp_path):
    # Synthetic data: two loadable files (one with a short record) and one with a mismatched header.
    folder = tmp_path / "delivery"
    (folder / "lab").mkdir(parents=True)
    csv_with_short_record = f'{HEADER}\r\nb2,x,,,007,,"l1\r\nl2"\r\n\r\nshort,1\r\n'
    (folder / "a.csv").write_bytes(csv_with_short_record.encode())
    (folder / "lab/b.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\nB10,"",1,2,3,g,NULL'.encode())
    )
    (folder / "c.csv").write_text("id,class\n1,2\n")
    return str(folder)


def test_load_assays_loads_valid_records_and_writes_rejects(spark, delivery, tmp_path):
    loaded_df = assays.load_assays(spark, delivery, str(tmp_path / "out"))
    assert to_multiset(loaded_df.drop("file")) == to_multiset(
        [
            ("b2", "x", None, None, "007", None, "l1\r\nl2", "007"),
            ("B10", None, "1", "2", "3", "g", "NULL", "3 g"),
        ]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected/assay.parquet"))
    expected = [("field_count", "short,1"), ("header", "id,class"), ("header", "1,2")]
    assert to_multiset(rejected_df.drop("file")) == to_multiset(expected)


def test_builds_release_from_delivered_files(spark, delivery):
    expected = [("id", "B10", "b10", 1), ("id", "b2", "b2", 2), ("class", "x", "x", 1)]
    assert to_multiset(assays.release_assays(spark, delivery)) == to_multiset(expected)


def test_version_store_ignores_replayed_commits_and_partial_writes(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.commit(spark.range(1))
    store.commit(spark.range(5), 0)
    spark.range(9).write.parquet(str(tmp_path / "v-0000000001-torn/rows.parquet"))
    assert store.latest().count() == 1
    assert store.commit(spark.range(2)) == 1
    assert (store.latest().count(), store.read().count()) == (2, 3)


def test_version_store_expires_only_versions_it_wrote(spark, tmp_path):
    VersionStore(spark, str(tmp_path)).commit(spark.range(1))
    store = VersionStore(spark, str(tmp_path), keep=1)
    for _ in range(3):
        store.commit(spark.range(1))
    assert store.numbers() == [0, 3]


def test_temporary_scratch_uses_shared_dir_and_is_cleaned_up(spark):
    with temporary_scratch(spark):
        (staged_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert scratch_path(spark, "x").startswith(get_shared_dir(spark))
        path = staged_df.inputFiles()[0]
        assert exists(spark, path)
    assert not exists(spark, path) and exists(spark, get_shared_dir(spark))
