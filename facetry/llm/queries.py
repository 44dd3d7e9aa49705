"""Report queries that run each corpus operator on a full table and hash its large outputs.

The reports are small enough to store and compare across runs. ``data_dir`` is the directory
containing the input tables. Digests are SHA-256 in lowercase hex.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.frames import alias_columns
from facetry.llm.bpe import Vocabulary, encode_and_decode
from facetry.llm.chat_trees import build_chat_trees, read_conversations
from facetry.llm.decontamination import find_leaks
from facetry.llm.embedding_dedup import group_similar_embeddings
from facetry.llm.language_id import fit_languages, identify_languages
from facetry.llm.line_dedup import drop_common_lines
from facetry.llm.pii import BASE_KINDS, find_pii, fit_pii_model
from facetry.llm.simhash import simhash_groups
from facetry.llm.substring_dedup import remove_repeated_words
from facetry.llm.suffix_dedup import remove_repeated_bytes
from facetry.operators.sizing import repartition_small_input
from facetry.sources.scratch import materialize
from facetry.sources.tables import read_table


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its 32-bit token ids and decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), Vocabulary.load(spark)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in an earlier document."""
    return remove_repeated_words(_read_documents(spark, data_dir), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *alias_columns(
            n_spans=F.size("removed_spans").cast("long"),
            kept_sha256=F.sha2("kept_bytes", 256),
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in at least ten documents."""
    return drop_common_lines(_read_documents(spark, data_dir), min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its group, and whether it is kept."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 3-word shingles and its group at Hamming distance <= 3."""
    return simhash_groups(_read_documents(spark, data_dir), shingle_words=3, radius=3)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", fold == 0)
    model = fit_languages(docs.filter(~F.col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def chat_round_trip(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Summarize each conversation's turns and loss-mask text, read back from stored chat trees."""
    conversations = read_conversations(
        materialize(build_chat_trees(turns, vocabulary)), vocabulary
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.select(
        "conv_id",
        *alias_columns(
            n_turns=F.size("turns").cast("long"),
            turns_sha256=F.sha2(F.array_join(serialized_turns, ""), 256),
            loss_chars=F.length("loss_text").cast("long"),
            loss_sha256=F.sha2("loss_text", 256),
            formatted_chars=F.length("formatted").cast("long"),
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base PII span counts and digest, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_pii(docs, fit_pii_model(repartition_small_input(docs))).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked items, and reparameterised item count."""
    flagged_docs = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    reparameterised_leaks = F.filter("leaks", lambda leak: leak.reparameterised)
    return flagged_docs.select(
        "doc_id",
        "contaminated",
        *alias_columns(
            n_items=F.size("leaks").cast("long"),
            n_reparameterised=F.size(reparameterised_leaks).cast("long"),
            items=F.array_join(F.col("leaks.item_id").cast("array<string>"), ","),
        ),
    )
