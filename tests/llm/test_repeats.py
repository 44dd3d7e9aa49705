import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetry.llm import plain_sql, queries
from facetry.llm.line_dedup import build_line_index, drop_common_lines
from facetry.llm.perfect_hash import PerfectHash
from facetry.llm.substring_dedup import remove_repeated_words
from facetry.llm.suffix_dedup import remove_repeated_bytes
from facetry.llm.suffix_sort import suffix_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus_with_repeats,
    documents,
    random_text,
    sha256,
    mask_to_spans,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    physical_plan,
    settings,
)


def reference_word_dedup(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                duplicate_mask[start : start + window] = [True] * window
        kept_bytes = b" ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(words), sum(duplicate_mask), mask_to_spans(
            duplicate_mask
        ), kept_bytes.decode()


def reference_byte_dedup(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        data[start : start + length]
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if substring_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), mask_to_spans(
            duplicate_mask
        ), kept_bytes


def reference_line_dedup(rows, frequency_threshold):
    doc_lines = [(doc_id, (text or "").encode().split(b"\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key
        for _, lines in doc_lines
        for key in {line.strip().lower() for line in lines}
    )
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if not line.strip()
            or doc_frequencies[line.strip().lower()] < frequency_threshold
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), b"\n".join(
            kept_lines
        ).decode()


@pytest.mark.parametrize(
    ("window", "chunk_bytes"), [(13, 4000), (13, 1 << 30), (4, 9000), (1, 9000)]
)
def test_word_dedup_matches_brute_force(spark, window, chunk_bytes):
    rows = corpus_with_repeats(window)
    result = remove_repeated_words(
        documents(spark, rows), window, chunk_bytes=chunk_bytes
    )
    assert to_multiset(result.drop("text")) == to_multiset(
        reference_word_dedup(rows, window)
    )


def test_detects_duplicates_at_every_block_offset(spark):
    source_words = [f"w{number}" for number in range(40)]
    rows = [(0, " ".join(source_words))]
    rows += [
        (offset + 1, " ".join(source_words[offset : offset + 13]))
        for offset in range(14)
    ]
    rows += [(99, " ".join(source_words[3:15]))]
    result = remove_repeated_words(documents(spark, rows), chunk_bytes=100)
    assert to_multiset(result.select("n_removed")) == {(13,): 14, (0,): 2}


@pytest.mark.parametrize(
    ("length", "chunk_bytes", "bucket_stretches"),
    [
        (200, 4000, 2048),
        (200, 1 << 30, 2048),
        (200, 9000, 2),
        (21, 9000, 5),
        (3, 9000, 2048),
    ],
)
def test_byte_dedup_matches_brute_force(spark, length, chunk_bytes, bucket_stretches):
    rows = corpus_with_repeats(length)
    result = remove_repeated_bytes(
        documents(spark, rows),
        length,
        chunk_bytes=chunk_bytes,
        bucket_stretches=bucket_stretches,
    )
    assert to_multiset(result.drop("text")) == to_multiset(
        reference_byte_dedup(rows, length)
    )


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_reuses_one_text_shuffle_across_three_passes(spark, typical_dir, operator):
    result = operator(spark.read.parquet(f"{typical_dir}/documents.parquet")).select(
        "n_removed"
    )
    result.collect()
    final_plan = physical_plan(result).partition("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\x00", b"ab" * 20, b"a" * 33]), min_size=1
    ),
    st.integers(1, 70),
)
def test_deep_shallow_sorting_orders_suffixes(parts, depth):
    text = b"".join(parts) + b"." * depth
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    count = len(prefixes)
    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8), np.arange(count), np.array([count]), depth
    )
    expected_ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        expected_ranks[p] for p in prefixes
    ]


@given(st.sets(st.integers(0, 2**64 - 1), max_size=300))
def test_perfect_hash_is_minimal(keys):
    keys = np.array(sorted(keys), np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "routed"])
def either_way_of_probing(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_line_dedup_matches_brute_force(spark, either_way_of_probing):
    rng = random.Random(1)
    shared_lines = [
        "Menu",
        " MENU\r",
        "É",
        "é",
        "",
        " \t",
        *(random_text(rng, 4) for _ in range(25)),
    ]
    texts = [
        "\n".join(
            rng.choice([random_text(rng, 5), rng.choice(shared_lines)])
            for _ in range(8)
        )
        for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "again\n" * 50_000]),
        (None, "menu"),
        (0, texts[0]),
    ]
    docs = documents(spark, rows)
    result = drop_common_lines(docs, 10, build_line_index(docs, shard_lines=5000))
    assert to_multiset(result.drop("text")) == to_multiset(
        reference_line_dedup(rows, 10)
    )


def test_fingerprints_prevent_false_matches_for_unindexed_lines(
    spark, either_way_of_probing
):
    index = build_line_index(documents(spark, [(1, "\n".join(map(str, range(500))))]))
    unindexed_text = "\n".join(map(str, range(500, 2000)))
    result = drop_common_lines(
        documents(spark, [(2, f"7\n{unindexed_text}")]), 1, index
    )
    assert to_multiset(result.select("n_dropped", "kept_text")) == {
        (1, unindexed_text): 1
    }


def test_word_and_line_dedup_reports_match_reference_sql(spark, typical_dir):
    word_report = queries.substring_dedup(spark, typical_dir)
    assert_matches_sql(word_report, plain_sql.KEPT_WORDS_SQL, typical_dir)
    assert_matches_sql(
        queries.line_dedup(spark, typical_dir), plain_sql.KEPT_LINES_SQL, typical_dir
    )


def test_byte_dedup_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    assert to_multiset(queries.suffix_array_dedup(spark, data_dir)) == to_multiset(
        (*id_and_counts, len(spans), sha256(kept_bytes))
        for *id_and_counts, spans, kept_bytes in reference_byte_dedup(rows, 200)
    )
