"""Test every operator on empty input and on input with nulls, duplicates and name collisions."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from facetry.llm.bpe import Vocabulary, decode_tokens, encode_texts
from facetry.llm.decontamination import find_leaks
from facetry.llm.embedding_dedup import group_similar_embeddings
from facetry.llm.language_id import fit_languages, identify_languages
from facetry.llm.line_dedup import drop_common_lines
from facetry.llm.pii import find_pii, fit_pii_model
from facetry.llm.simhash import simhash_groups
from facetry.llm.substring_dedup import remove_repeated_words
from facetry.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import CLASHING_NAMES, with_clashing_columns
from tests.support import to_multiset, make_df

SCHEMA = "doc_id bigint, text string, lang string, embedding array<float>"
ROWS = [
    (None, None, None, None),
    *[(1, "one two three four " * 15, "en", [1.0, 2.0])] * 2,
]


class LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "facetry"
        ), f"tasks would have to import {module}.{name}"
        # Broadcast variables can only be resolved inside a task, so use the ID as a placeholder.
        return int if name == "_from_id" else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_must_carry_their_code(monkeypatch):
    def dump_and_load(serializer, value, original_dumps=CloudPickleSerializer.dumps):
        pickled = original_dumps(serializer, value)
        LibraryFreeUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_load)


def round_trip(docs):
    vocabulary = Vocabulary.load(docs.sparkSession)
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary)


OPERATORS = {
    "bpe": round_trip,
    "embeddings": lambda docs: group_similar_embeddings(docs, id_column="doc_id"),
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "words": remove_repeated_words,
    "bytes": remove_repeated_bytes,
    "pii": lambda docs: find_pii(docs, fit_pii_model(docs)),
    "lines": drop_common_lines,
    "simhash": simhash_groups,
    "leaks": lambda docs: find_leaks(docs, docs.withColumn("item_id", F.lit(1))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](make_df(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_replaced_without_affecting_results(
    spark, as_if_large, name
):
    docs = make_df(spark, SCHEMA, ROWS)
    baseline_df = OPERATORS[name](docs)
    result_df = OPERATORS[name](with_clashing_columns(docs))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(result_df.columns) <= {*baseline_df.columns, *CLASHING_NAMES}
    rows = [row.asDict(recursive=True) for row in result_df.collect()]
    assert len(rows) == len(ROWS)
    assert to_multiset(
        [row.pop(column) for column in baseline_df.columns] for row in rows
    ) == to_multiset(baseline_df)
    assert all(
        value == {"mine": column} for row in rows for column, value in row.items()
    )
