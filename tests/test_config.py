import json
import shutil

import duckdb
import pytest

from facetry.config.dialect import from_duckdb
from facetry.config.loading import load_configuration, read_document
from facetry.config.shapes import check_shapes
from facetry.errors import ConfigError
from facetry.plans import drafts
from facetry.release.build import plan_datasets
from tests.example import ABSENT, CONFIG, DATA, EXAMPLES, example_with_override
from tests.support import to_multiset, make_df


def test_json_json5_and_yaml_parse_to_same_document(spark, tmp_path):
    file_contents = {
        "a.json": '{"url": "http://x/*y*/, ]", "list": [1, true, null], "it\'s": "a \\"b\\""}',
        "a.json5": """{ // the address
            url: 'http://x/*y*/, ]', /* a list, */ list: [1, true, null, /* no more */],
            'it\\'s': 'a "b"',
        }""",
        "a.YML": 'url: "http://x/*y*/, ]"\nlist: [1, true, null]\nit\'s: a "b"',
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
        assert read_document(spark, str(tmp_path / name)) == json.loads(
            file_contents["a.json"]
        )


@pytest.mark.parametrize(
    "name", ["missing.json", "broken.json", "broken.yaml", "broken.toml"]
)
def test_unreadable_file_raises_config_error(spark, tmp_path, name):
    if name.startswith("broken"):
        (tmp_path / name).write_text('{"views": [')
    with pytest.raises(ConfigError, match=name):
        read_document(spark, str(tmp_path / name))


@pytest.mark.parametrize(
    "expression",
    [
        "TRIM(CONCAT(code, ' ', NULL, \"two words\"))",
        "IF(STARTS_WITH(code, 'AB'), concat_ws('/', CODE[0:3], code[4:6]), code[5:7])",
        "concat (code[:2], code[3:], code[4:2], 7)",
        r"'concat(a[1:2]) \n it''s' || code",
    ],
)
def test_translated_expressions_match_duckdb_results(spark, expression):
    values_clause = (
        "(VALUES ('ABCDEFGHI', 'x'), ('ab_de', NULL), ('', ' '), (NULL, NULL))"
    )
    query = (
        f'SELECT code, {expression} FROM {values_clause} AS codes(code, "two words")'
    )
    assert to_multiset(spark.sql(from_duckdb(query))) == to_multiset(
        duckdb.connect().sql(query).fetchall()
    )


INVALID_SCHEMA_CASES = [
    ("config/views", ABSENT, "$.views: missing"),
    ("config/filters", [], "$.filters: must not be empty"),
    ("config/theme", "dark", "$.theme: not allowed"),
    ("config", [], "$: expected object"),
    ("config/filters/0", "plot", "$.filters[0]: expected object"),
    ("config/filters/0/label", 7, "$.filters[0].label: expected text"),
    ("config/filters/0/label", None, "$.filters[0].label: expected text"),
    ("config/filters/0/filter_labels", ABSENT, "$.filters[0].filter_labels: missing"),
    ("config/filters/0/min", 1, "$.filters[0].min: not allowed"),
    (
        "config/filters/0/query_columns",
        {},
        "$.filters[0].query_columns.column: missing",
    ),
    (
        "config/filters/2/match",
        "like",
        "$.filters[2].match: expected one of exact, prefix",
    ),
    ("config/filters/3/min", "0", "$.filters[3].min: expected number"),
    ("config/filters/3/min", True, "$.filters[3].min: expected number"),
    (
        "config/views/0/columns/1/enabled",
        "no",
        "$.views[0].columns[1].enabled: expected flag",
    ),
    (
        "config/views/0/filters/2/group_id",
        ABSENT,
        "$.views[0].filters[2].group_id: missing",
    ),
    (
        "config/views/0/filters/2/filter_id",
        "x",
        "$.views[0].filters[2].filter_id: not allowed",
    ),
    (
        "config/views/0/filters/2/filters/1/filter_id",
        ["sown"],
        "$.views[0].filters[2].filters[1].filter_id: expected text",
    ),
    (
        "config/columns/harvests/plot/url",
        ABSENT,
        "$.columns.harvests.plot.url: missing",
    ),
    (
        "config/columns/harvests/plot/type",
        "array-link",
        "$.columns.harvests.plot.delimiter: missing",
    ),
    ("data/0/path", ABSENT, "$[0].path: missing"),
    (
        "data/0/create_columns/0/command",
        {},
        "$[0].create_columns[0].command: expected text",
    ),
    ("data", [], "$: must not be empty"),
    ("data/0/comment", {"any": ["thing"]}, None),
    ("config/filters/3/max", 2.5, None),
    ("config/views/0/filters", [], None),
]


def test_schema_errors_are_reported_with_json_path(spark):
    rows = [
        (draft_id, *map(json.dumps, example_with_override(path, value)))
        for draft_id, (path, value, _) in enumerate(INVALID_SCHEMA_CASES)
    ]
    validated_df = check_shapes(
        make_df(spark, "draft_id int, config_text string, data_text string", rows)
    )
    errors_by_draft = {draft_id: [] for draft_id in range(len(rows))}
    for row in validated_df.collect():
        assert row.accepted == (not row.problems)
        errors_by_draft[row.draft_id] += row.problems
    assert list(errors_by_draft.values()) == [
        [error] if error else [] for *_, error in INVALID_SCHEMA_CASES
    ]


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
def test_schema_validation_rejects_documents_flagged_by_audits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accepted_by_document = {
        r[:2]: r.accepted
        for r in drafts.validate_config_schema(spark, data_dir).collect()
    }
    assert (
        len(accepted_by_document)
        == 2 * spark.read.parquet(f"{data_dir}/config_drafts.parquet").count()
    )
    unreadable_df = drafts.audit_config_references(spark, data_dir).filter(
        "rule = 'unreadable'"
    )
    invalid_documents = {(row.draft_id, row.subject) for row in unreadable_df.collect()}
    invalid_documents |= {
        (r[0], "config_text")
        for r in drafts.audit_filter_shapes(spark, data_dir).collect()
    }
    assert invalid_documents and not any(
        accepted_by_document[document] for document in invalid_documents
    )
    assert any(accepted_by_document.values())


def plan_from_config(spark, config_dir, config, data):
    shutil.copy(EXAMPLES / "harvest.csv", config_dir)
    for name, document in {"config.json": config, "data.json": data}.items():
        (config_dir / name).write_text(json.dumps(document))
    return plan_datasets(
        load_configuration(
            spark,
            f"{config_dir}/config.json",
            f"{config_dir}/data.json",
            str(config_dir),
        )
    )


@pytest.mark.parametrize(
    ("path", "value", "message"),
    [
        (
            "config/filters/1/type",
            "slider",
            r"config.json \$.filters\[1\].type: expected one of",
        ),
        ("config/filters/+", CONFIG["filters"][0], "duplicate_filter plot"),
        (
            "config/views/0/filters/0/filter_id",
            "x",
            "(?s)unknown_filter x.*unused_filter plot",
        ),
        ("config/views/0/filters/2/group_id", "crop", "duplicate_group_id crop"),
        (
            "config/views/+",
            CONFIG["views"][0] | {"id": "other"},
            "duplicate_url_name harvest",
        ),
        ("config/views/0/source", "nowhere", "unknown_source nowhere"),
        ("config/views/0/columns/0/name", "Plot", "listed_missing harvests Plot"),
        ("config/filters/2/query_columns", {"column": "x"}, "query_missing harvests x"),
        ("config/columns/harvests/x", {}, "unknown_column harvests x"),
        (
            "config/filters/0/filter_labels",
            "lower(nothing)",
            "label over dataset 'harvest'",
        ),
        ("data/+", DATA[0], "duplicate_dataset harvest"),
        ("data/0/name", "View", "taken by another table"),
        ("data/0/path", "gone.csv", "nothing found"),
        ("data/0/path", "harvest.xlsx", "neither Parquet"),
        ("data/0/filter_column", "plot", "needs both filter and filter_column"),
        (
            "data/0/create_columns/+",
            {"name": "CROP", "command": "1"},
            "clashes with the column",
        ),
        (
            "data/0/create_columns/0/command",
            "plot[0:3]",
            "command for 'gen_yield' is invalid",
        ),
    ],
)
def test_invalid_config_raises_config_error(spark, tmp_path, path, value, message):
    with pytest.raises(ConfigError, match=message):
        plan_from_config(spark, tmp_path, *example_with_override(path, value))


def test_overrides_for_unknown_view_only_log_warning(spark, tmp_path, caplog):
    assert plan_from_config(
        spark, tmp_path, *example_with_override("config/columns/retired", {"x": {}})
    ).keys() == {"harvest"}
    assert "unknown view 'retired'" in caplog.text


def test_unreadable_drafts_are_reported(spark, tmp_path, caplog):
    # The second and third configs are intentionally malformed.
    config_texts = [json.dumps(CONFIG), json.dumps(CONFIG)[:-9], "[]"]
    rows = [(draft_id, text, "[]") for draft_id, text in enumerate(config_texts)]
    drafts_df = make_df(
        spark, "draft_id bigint, config_text string, data_text string", rows
    )
    drafts_df.write.parquet(str(tmp_path / "config_drafts.parquet"))
    flattened_df = drafts.flatten_config_drafts(spark, str(tmp_path), str(tmp_path))
    assert {row.draft_id for row in flattened_df.collect()} == {0}
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "unreadable_drafts.parquet"))
    ) == to_multiset([[1], [2]])
    assert "2 drafts cannot be read" in caplog.text
