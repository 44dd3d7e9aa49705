import base64
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from facetry.errors import ConfigError
from facetry.llm import queries
from facetry.llm.bpe import (
    DEFAULT_PATTERN,
    DEFAULT_RANKS_FILE,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, sha256
from tests.support import to_multiset, connect_duckdb, make_df


def load_reference_encoder(file_name):
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        file_name, pat_str=DEFAULT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return load_reference_encoder(DEFAULT_RANKS_FILE)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids
):
    long_word = "".join(random.Random(0).choices("etaoinshré", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's  we'LL\x1c\x85 ",
        "a" * 4096,
        "a" * 50_001,
    ]
    rows = [
        *enumerate([*texts, long_word, long_word[:3000]]),
        (None, "same"),
        (None, "same"),
    ]
    result_df = decode_tokens(
        encode_texts(documents(spark, rows), vocabulary), vocabulary
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("ab '\n1=")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    actual_ids = vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual_ids == [expected_ids(text) for text in texts]


def test_loads_custom_ranks_file(spark):
    file_name = "byte_bpe_multi_50k.tiktoken"
    text = "Grüße aus 東京, привет мир!"
    vocabulary = Vocabulary.load(
        spark, str(Path(os.environ["TOKENIZER_DIR"], file_name))
    )
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        load_reference_encoder(file_name)(text)
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, None], [-1], [vocabulary.size]]
    df = make_df(spark, "token_ids array<int>", [(ids,) for ids in token_id_lists])
    decoded = [row.decoded for row in decode_tokens(df, vocabulary).collect()]
    assert decoded == [b"", b"", b"a", None, None, None]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ConfigError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_round_trip_report_covers_all_documents(spark, typical_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text),
        )

    rows = (
        connect_duckdb(typical_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    assert to_multiset(queries.bpe_round_trip(spark, typical_dir)) == to_multiset(
        build_expected_row(*row) for row in rows
    )
