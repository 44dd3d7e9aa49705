import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetry.llm import queries
from facetry.llm.language_id import fit_languages, identify_languages
from facetry.sources.tables import read_table
from tests.llm.support import documents
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def corpus(session, typical_dir):
    return read_table(session, typical_dir, "documents")


@pytest.fixture(scope="module")
def model_without_french(corpus):
    return fit_languages(corpus.filter("lang != 'fr'"))


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus, typical_dir, tmp_path
):
    true_labels = dict(corpus.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    predictions = queries.language_id(spark, typical_dir).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out_ids
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01
    assert all(0 <= row.score <= 1 for row in predictions)

    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    corpus.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(queries.language_id(spark, str(tmp_path))) == to_multiset(
        predictions
    )


def test_rejects_language_unseen_in_training(corpus, model_without_french):
    predictions = identify_languages(corpus, model_without_french)
    rejection_rates = dict(
        predictions.groupBy("lang").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rejection_rates.pop("fr") > 0.9
    assert max(rejection_rates.values()) < 0.02


def test_handles_edge_case_texts(spark, corpus, model_without_french):
    german = " ".join(row.text for row in corpus.filter("lang = 'de'").take(5))
    texts = [
        None,
        "",
        "12 ?!",
        "́",
        "Совсем другой язык " * 9,
        "0 " * 700_000 + german.upper(),
    ]
    predictions = identify_languages(
        documents(spark, enumerate(texts)), model_without_french
    )
    *letterless_rows, unseen_language_row, padded_german_row = sorted(
        predictions.select("doc_id", "lang_pred", "rejected").collect()
    )
    assert {row[1:] for row in letterless_rows} == {("und", True)}
    assert (
        unseen_language_row.rejected
        and unseen_language_row.lang_pred in model_without_french.languages
    )
    assert padded_german_row[1:] == ("de", False)


def test_one_label_can_cover_two_scripts(spark):
    # Synthetic training phrases.
    samples = [
        ("sr", "dobar dan prijatelju"),
        ("sr", "добар дан пријатељу"),
        ("fi", "hyvää päivää"),
    ]
    rows = [
        (lang, f"{text} {number}") for lang, text in samples for number in range(40)
    ]
    docs = make_df(
        spark, "lang string, text string", [*rows, (None, "no label"), ("xx", None)]
    )
    model = fit_languages(docs, sample_per_language=60)
    assert (model.languages, model.owners.tolist()) == (["fi", "sr"], [0, 1, 1])
    predictions = identify_languages(docs.dropna(), model)
    assert predictions.filter("lang_pred = lang AND score > 0.99").count() == len(rows)


def test_without_labels_only_letterless_texts_are_rejected(spark):
    docs = make_df(spark, "lang string, text string", [(None, "words"), (None, "1")])
    predictions = identify_languages(docs, fit_languages(docs)).drop("lang")
    assert to_multiset(predictions) == to_multiset(
        [("words", "und", 0.0, False), ("1", "und", 0.0, True)]
    )
