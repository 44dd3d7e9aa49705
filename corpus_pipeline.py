"""From raw documents to token ids: filter by language, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Every stage supports empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.functions.text import column
from facetry.llm.bpe import Vocabulary, encode_and_decode
from facetry.llm.columns import text_or_empty
from facetry.llm.decontamination import find_leaks
from facetry.llm.language_id import fit_languages, identify_languages
from facetry.llm.line_dedup import drop_common_lines
from facetry.llm.simhash import deduplicate_by_simhash
from facetry.operators.sizing import repartition_small_input
from facetry.session import build_session
from facetry.sources.scratch import materialize, temporary_scratch
from facetry.sources.tables import read_table, write_dataset


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix all columns except ``doc_id`` and ``text`` so stage outputs cannot overwrite them."""
    return docs.toDF(*map(_passthrough_name, docs.columns))


def _restore_input_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``df``, reversing ``_prefix_passthrough_columns``."""
    return df.select(
        *[column(_passthrough_name(name)).alias(name) for name in docs.columns]
    )


def _passthrough_name(name: str) -> str:
    return name if name in ("doc_id", "text") else f"_given_{name}"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are rejected by a model fit on the labelled ones."""
    predictions = identify_languages(
        _prefix_passthrough_columns(docs), fit_languages(docs)
    )
    return _restore_input_columns(predictions.filter(~F.col("rejected")), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    No documents are dropped, even if their text ends up empty. Null text becomes an empty string.
    """
    cleaned = drop_common_lines(_prefix_passthrough_columns(docs), min_documents=10)
    updates = {
        "text": F.col("kept_text"),
        _passthrough_name("n_chars"): F.length("kept_text").cast("long"),
    }
    return _restore_input_columns(cleaned.withColumns(updates), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Null and blank texts form a single cluster."""
    return deduplicate_by_simhash(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged = find_leaks(
        _prefix_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(flagged.filter(~F.col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and whether decoding restores the text."""
    decoded = encode_and_decode(docs.select("doc_id", "text"), Vocabulary.load(spark))
    return decoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_input(docs), sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new path for the table of token ids")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        write_dataset(run(spark, args.input), args.output)


if __name__ == "__main__":
    main()
