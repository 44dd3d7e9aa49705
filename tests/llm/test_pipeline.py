import random

import pyarrow as pa
import pytest

import corpus_pipeline
from facetry.sources.scratch import materialize
from facetry.sources.tables import read_table
from tests.llm.support import with_clashing_columns
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN, COPY, FOREIGN, BLANK, LEAKY, WITH_BANNER = range(-6, 0)
BANNER = "accept all cookies"


@pytest.fixture
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_applies_each_stage_and_preserves_clean_documents(spark, small_dir, vocabulary):
    corpus = read_table(spark, small_dir, "documents")
    rng = random.Random(5)
    words = [
        word
        for row in corpus.filter("lang = 'en'").collect()
        for word in row.text.split()
    ]
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text

    def generate_text():
        return " ".join(rng.choices(words, k=300))

    texts = {
        CLEAN: generate_text(),
        FOREIGN: "Совсем другой язык " * 30,
        BLANK: None,
        None: generate_text(),
    }
    texts |= {
        COPY: texts[CLEAN].replace(" ", "  "),
        LEAKY: f"{generate_text()} {benchmark_text} {generate_text()}",
    }
    texts |= {
        doc_id: f"{BANNER}\n{generate_text()}"
        for doc_id in [WITH_BANNER, *range(-20, -10)]
    }
    synthetic_df = make_df(
        spark,
        SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in texts.items()],
    )
    docs = with_clashing_columns(corpus.unionByName(synthetic_df))

    remaining_ids = set(texts)
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, small_dir))
        assert output_df.dtypes == docs.dtypes
        rows_by_id = {row.doc_id: row for row in output_df.collect()}
        dropped_ids_by_stage.append(remaining_ids - rows_by_id.keys())
        docs, remaining_ids = output_df, remaining_ids & rows_by_id.keys()
    assert dropped_ids_by_stage == [{FOREIGN, BLANK}, set(), {COPY}, {LEAKY}]
    expected_text = texts[WITH_BANNER].removeprefix(f"{BANNER}\n")
    assert (rows_by_id[WITH_BANNER].text, rows_by_id[WITH_BANNER].n_chars) == (
        expected_text,
        len(expected_text),
    )

    tokenized_by_id = {
        row.doc_id: row
        for row in corpus_pipeline.tokenize(spark, docs, small_dir).collect()
    }
    assert tokenized_by_id.keys() == rows_by_id.keys() and all(
        row.round_trips for row in tokenized_by_id.values()
    )
    assert [tokenized_by_id[CLEAN].token_ids] == vocabulary.encode(
        pa.array([texts[CLEAN]])
    ).to_pylist()


def test_empty_tables_produce_empty_output(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
