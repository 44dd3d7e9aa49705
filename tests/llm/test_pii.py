"""All names, numbers, addresses and credentials in this module are synthetic."""

import random
import re
from collections import Counter

import pytest

from facetry.llm import queries
from facetry.llm.pii import BASE_KINDS, find_pii, fit_pii_model
from facetry.llm.weak_labels import (
    NO_VOTES,
    VotePatternCount,
    estimate_reliabilities,
    train_classifier,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, sha256
from tests.support import to_multiset, connect_duckdb, physical_plan


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(card_digits):
    terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(card_digits))
    ]
    return 16 <= len(card_digits) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda value: passes_luhn(digits(value))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    docs = documents(spark, enumerate(texts))
    return [
        row.pii_spans for row in sorted(find_pii(docs, fit_pii_model(docs)).collect())
    ]


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(4)
    parts = [
        *"@.-+( \n\x01é🙂",
        "a",
        "0",
        "255",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "+1 (555) 010-0",
    ]
    parts += ["4111 1111 1111 1111", "4111111111111112"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "10.0.0.1, " * 3000,
        "1 " * 30_000,
        "x@y" + ".z" * 30_000,
    ]
    actual = [
        [span[:3] for span in spans if span.kind in BASE_KINDS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert Counter(kind for spans in actual for kind, _, _ in spans).keys() == set(
        BASE_KINDS
    )


def test_very_long_runs_take_linear_time(spark):
    texts = ["a" * 500_000 + " @", "7" * 500_000, "Aa" * 250_000]
    assert collect_pii_spans(spark, texts) == [[], [], []]


def test_classifier_adds_only_spans_with_supporting_evidence(spark):
    expected = {
        "Ask Maria Quellbach about it.": [("name", "Maria Quellbach")],
        "We met Dr. Zorvath today.": [("name", "Zorvath")],
        'token = "9f8e7d6c5b4a39281706f5e4"': [("secret", "9f8e7d6c5b4a39281706f5e4")],
        "her SSN is 123-45-6789.": [("national_id", "123-45-6789")],
        "ring (555) 010-0199 now": [("local_phone", "(555) 010-0199")],
        "ring +1 (555) 010-0199 now": [("phone", "+1 (555) 010-0199")],
        "pay to GB82 WEST 1234 5698 7654 32 soon": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "she lives at 12 Quince Street now": [("address", "12 Quince Street")],
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432": [],
        "the General Public License, version 3": [],
        "over the Great Plains in 1999": [],
    }
    for (text, expected_spans), spans in zip(
        expected.items(), collect_pii_spans(spark, expected), strict=True
    ):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == expected_spans


def test_expectation_maximisation_recovers_reliabilities():
    rng = random.Random(0)
    true_reliabilities = {"good": 0.95, "fair": 0.8, "so-so": 0.7, "poor": 0.55}
    counts = Counter(
        tuple(
            "-+"[(rng.random() < reliability) == label] + name
            for name, reliability in true_reliabilities.items()
        )
        for label in [True, False] * 10_000
    )
    pattern_counts = [
        VotePatternCount(votes, [], count) for votes, count in counts.items()
    ]
    assert estimate_reliabilities(pattern_counts, true_reliabilities) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_generalises_to_candidates_without_votes():
    pattern_counts = [
        VotePatternCount(["+cue"], ["assigned"], 900),
        VotePatternCount([], ["inline"], 900),
    ]
    weights = train_classifier(pattern_counts, {"cue": 0.9})
    assert (
        weights[NO_VOTES] + weights["assigned"]
        > 0
        > weights[NO_VOTES] + weights["inline"]
    )


def test_report_matches_reference_rules_without_udfs_or_shuffles(spark, typical_dir):
    def build_expected_row(doc_id, text):
        spans = reference_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        return (
            doc_id,
            *counts,
            sha256(",".join(":".join(map(str, span)) for span in spans)),
        )

    result = queries.personal_data(spark, typical_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))
    rows = (
        connect_duckdb(typical_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert to_multiset(result.drop("spans")) == to_multiset(
        build_expected_row(*row) for row in rows
    )
