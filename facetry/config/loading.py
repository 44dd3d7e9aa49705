"""Load and validate a configuration from JSON, JSON5 or YAML files."""

import ast
import json
import logging
import posixpath
import re
from collections import Counter
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config import audits
from facetry.config.model import Configuration
from facetry.config.shapes import check_shapes
from facetry.errors import ConfigError
from facetry.frames import literal_frame
from facetry.operators.quality import format_findings
from facetry.session import map_concurrently
from facetry.sources import files

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)

# JSON5 extensions used in handwritten files. Match string literals first so their contents are
# not mistaken for comments or trailing commas.
_WHITESPACE_OR_COMMENTS = r"(?:\s|//[^\n]*|/\*.*?\*/)*+"
_JSON5_TOKEN_PATTERN = re.compile(
    rf"""(?P<double>"(?:[^"\\]|\\.)*")
    | (?P<single>'(?:[^'\\]|\\.)*')
    | (?P<key>[A-Za-z_$][\w$]*)(?={_WHITESPACE_OR_COMMENTS}:)
    | //[^\n]* | /\*.*?\*/ | ,(?={_WHITESPACE_OR_COMMENTS}[\]}}])""",
    re.VERBOSE | re.DOTALL,
)


def _normalize_json5_token(token: re.Match) -> str:
    if token["single"]:
        return json.dumps(ast.literal_eval(token["single"]))
    return json.dumps(token["key"]) if token["key"] else token["double"] or " "


def read_document(spark: SparkSession, path: str) -> Any:
    """Parse a ``.json``, ``.json5``, ``.yaml`` or ``.yml`` file into Python objects.

    JSON files may have comments, trailing commas, single quotes and unquoted keys.
    """
    suffix = posixpath.splitext(path)[1].lower()
    if suffix not in (".json", ".json5", ".yaml", ".yml"):
        raise ConfigError(f"{path} is not a .json, .json5, .yaml or .yml file")
    if not files.exists(spark, path):
        raise ConfigError(f"nothing found at {path}")
    text = files.read_text(spark, path)
    if suffix.startswith(".json"):
        try:
            return json.loads(_JSON5_TOKEN_PATTERN.sub(_normalize_json5_token, text))
        except (ValueError, SyntaxError) as error:
            raise ConfigError(f"{path} is not well-formed: {error}") from error
    if yaml is None:
        raise ConfigError(f"reading {path} needs the package PyYAML")
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ConfigError(f"{path} is not well-formed: {error}") from error


def _build_draft_df(spark: SparkSession, config: Any, datasets: Any) -> DataFrame:
    """Serialize both documents into a single-row drafts DataFrame. Non-JSON values become null."""
    json_docs = [
        json.dumps(document, default=lambda _: None) for document in (config, datasets)
    ]
    return literal_frame(
        spark,
        [(1, *json_docs)],
        "draft_id bigint, config_text string, data_text string",
    )


def load_configuration(
    spark: SparkSession,
    config_path: str,
    data_path: str,
    base_dir: str = "",
    rewrite_sql: Callable[[str], str] | None = None,
) -> Configuration:
    """Load the configuration and dataset documents and validate their structure.

    If provided, ``rewrite_sql`` translates each ``filter_labels`` and ``command`` expression
    to Spark SQL.
    """
    config = read_document(spark, config_path)
    datasets = read_document(spark, data_path)
    validation_df = check_shapes(_build_draft_df(spark, config, datasets))
    path_col = F.when(F.col("document") == "config_text", config_path).otherwise(
        data_path
    )
    problems_df = validation_df.select(
        path_col.alias("path"), F.explode("problems").alias("problem")
    )
    if report := format_findings(problems_df):
        raise ConfigError(f"the documents have the wrong shape:{report}")
    for view_id in config.get("columns", {}).keys() - {
        view["id"] for view in config["views"]
    }:
        log.warning("the overrides for the unknown view %r are ignored", view_id)
    if rewrite_sql:
        for definition in config["filters"]:
            if "filter_labels" in definition:
                definition["filter_labels"] = rewrite_sql(definition["filter_labels"])
        for dataset in datasets:
            dataset["create_columns"] = [
                column | {"command": rewrite_sql(column["command"])}
                for column in dataset.get("create_columns", [])
            ]
    return Configuration.from_documents(spark, config, datasets, base_dir)


def validate(config: Configuration, datasets: Mapping[str, DataFrame]) -> None:
    """Audit ``config`` and raise a ``ConfigError`` listing the violations, if any.

    ``datasets`` must contain every configured dataset; only their column names are used.
    """
    config_document, data_document = config.to_documents()
    name_counts = Counter(dataset["name"].lower() for dataset in data_document)
    report = "".join(
        f"\n  duplicate_dataset {name}" for name in name_counts if name_counts[name] > 1
    )

    draft = _build_draft_df(config.spark, config_document, data_document)
    sources = {}
    for dataset in data_document:
        computed_columns = {
            column["name"] for column in dataset.get("create_columns", [])
        }
        columns = datasets[dataset["name"]].columns
        sources[dataset["path"]] = [
            name for name in columns if name not in computed_columns
        ]
    checks = [
        lambda: audits.find_broken_references(draft, sources),
        lambda: audits.find_column_problems(draft, sources).select(
            "rule", "view_id", "column_name"
        ),
        lambda: audits.find_override_problems(draft, sources).select(
            "rule", "view_id", "column_name"
        ),
        lambda: audits.find_key_collisions(draft).select(
            F.concat(F.lit("duplicate_"), "catalog_key").alias("rule"), "key_value"
        ),
    ]
    reports = map_concurrently(
        config.spark, lambda check: format_findings(check().drop("draft_id")), checks
    )
    if report := report + "".join(reports.values()):
        raise ConfigError(f"the configuration cannot be released:{report}")
