"""All benchmark questions in this module are synthetic."""

import pytest

from facetry.llm import decontamination, queries
from facetry.llm.decontamination import MAX_BROADCAST_WINDOWS, find_leaks
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, connect_duckdb, make_df

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} walks {1} {2} to the old mill and then {3} {2} to the river. How far does {4} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Zelda", 5, "miles", 7, "Zelda")
SHORT_QUESTION = "what colour is a ripe banana"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, ORIGINAL_QUESTION),
    (
        3,
        "Ines gives Otto 3 red marbles, so that Otto owns twice as many marbles as before.",
    ),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, SHORT_QUESTION),
    (6, None),
    (7, "yes or no"),
]
EXPECTED_LEAKS = {
    f"Homework.\n{ORIGINAL_QUESTION} Good luck!": [(1, False)],
    f"Homework {ORIGINAL_QUESTION}": [(1, False)],
    ORIGINAL_QUESTION.upper(): [(1, False)],
    ORIGINAL_QUESTION.lower().replace(" ", " ### "): [(1, False)],
    "filler " * 100_000 + ORIGINAL_QUESTION: [(1, False)],
    QUESTION_TEMPLATE.format("Mary Ann", "1,200.5", "km", "twelve", "Mary Ann"): [
        (1, True)
    ],
    QUESTION_TEMPLATE.format("Quentin", 8, "km", 9, "Rosalind"): [],
    "Ada gives Bo 9 red marbles, so that Bo owns twice as many marbles as before.": [
        (3, True)
    ],
    "Bo gives Bo 9 red marbles, so that Bo owns twice as many marbles as before.": [],
    "she walks 5 miles to the old mill and then rests": [],
    "9 8 7 6 5 4 3 2 1 0 19 18 17 16": [],
    "0 1 2 3 4 5 6 7 8 9 10 11 12 13 14": [(4, False)],
    f"so {SHORT_QUESTION}? {ORIGINAL_QUESTION}": [(None, False), (1, False)],
    "yes or no": [],
    **dict.fromkeys(EDGE_CASE_TEXTS, ()),
}


def phrase(letter, count=10):
    return " ".join(f"w{letter}{suffix}" for suffix in "abcdefghijklmnopqrst"[:count])


def collect_leaks(spark, items, texts):
    result = find_leaks(
        documents(spark, list(enumerate(texts))), make_df(spark, ITEM_SCHEMA, items)
    )
    return {row.text: [tuple(leak) for leak in row.leaks] for row in result.collect()}


@pytest.mark.parametrize("broadcast_windows", [MAX_BROADCAST_WINDOWS, 0])
def test_flags_copies_and_consistent_variants_as_leaks(
    spark, as_if_large, broadcast_windows
):
    rows = [(1, text) for text in EXPECTED_LEAKS] + [
        (None, ORIGINAL_QUESTION.upper())
    ] * 2
    benchmark_df = make_df(spark, ITEM_SCHEMA, BENCHMARK)
    result = find_leaks(
        documents(spark, rows), benchmark_df, broadcast_windows=broadcast_windows
    )
    actual = [
        (
            row.text,
            row.contaminated,
            [(leak.item_id, leak.reparameterised) for leak in row.leaks],
        )
        for row in result.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (text, bool(EXPECTED_LEAKS[text]), EXPECTED_LEAKS[text]) for _, text in rows
    )


def test_sums_matched_words_across_fragments_of_edited_copy(spark):
    words = [f"w{first}{second}" for first in "abc" for second in "abcdefghij"]
    edited_text = " ".join(
        "changed" if index % 10 == 9 else word for index, word in enumerate(words)
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(5, " ".join(words))])
    [row] = find_leaks(documents(spark, [(1, edited_text)]), benchmark_df).collect()
    assert row.leaks == [(5, 27, False)]


def test_aligns_per_template_and_identifies_exact_item(spark, monkeypatch):
    def make_question(item_id, unit):
        name = "Q" + "".join("aeiouybcdf"[int(digit)] for digit in str(item_id % 30))
        return QUESTION_TEMPLATE.format(
            name, item_id // 30, unit, 100 + item_id % 30, name
        )

    alignments = []
    original_alignments = decontamination._alignments

    def alignments_spy(*args):
        alignments.append(original_alignments(*args))
        return alignments[-1]

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    copies = [(item_id, make_question(item_id, "miles")) for item_id in range(900)]
    variants = [(-1 - item_id, make_question(item_id, "km")) for item_id in range(900)]
    two_item_doc = (900, f"{copies[77][1]} and {copies[555][1]}")
    docs = documents(spark, [*copies, *variants, two_item_doc])
    leaks_by_doc = {
        row.doc_id: [(leak.item_id, leak.reparameterised) for leak in row.leaks]
        for row in find_leaks(docs, make_df(spark, ITEM_SCHEMA, copies)).collect()
    }
    assert all(leaks_by_doc[doc_id] == [(doc_id, False)] for doc_id, _ in copies)
    assert all(
        [reparameterised for _, reparameterised in leaks_by_doc[doc_id]] == [True]
        for doc_id, _ in variants
    )
    assert leaks_by_doc[900] == [(77, False), (555, False)]
    # Allow two alignments per passage: one for the original casing and one for lower case.
    assert alignments[0].count() <= 2 * (len(copies) + len(variants))


def test_shared_text_counts_towards_every_item_containing_it(spark):
    a, b, c, d, e, f, g, h, i, j = map(phrase, "abcdefghij")
    items = [
        (1, f"{a} {b}"),
        (2, f"{a} link {c}"),
        (3, f"{d} link 5 {e} 5"),
        (4, f"{d} link 5 {e} 7"),
        (5, f"{f} link {g}"),
        (6, f"{f} {g}"),
        (7, f"{h} link {h}"),
        (8, f"Zelda {i} link {j} Zelda"),
    ]
    expected = {
        f"{a} changed {c}": [(2, 20, False)],
        a: [],
        f"{a} changed {a}": [],
        f"{d} changed 5 {e} 7": [(3, 21, False), (4, 22, False)],
        f"{f} {g}": [(5, 20, False), (6, 20, False)],
        h: [],
        f"{h} changed {h}": [(7, 20, False)],
        f"zelda {i} changed {j} Zelda": [(8, 21, False)],
    }
    assert collect_leaks(spark, items, expected) == expected


def test_reports_items_nested_in_other_items(spark):
    values = [(5, 7), (5, 9), (6, 7), (6, 9)]
    template_items = [
        (item_id, f"{x} {phrase('a', 14)} {y}") for item_id, (x, y) in enumerate(values)
    ]
    inner = template_items[3][1]
    outer = f"{phrase('b')} {inner} {phrase('c')}"
    expected = {
        outer: [(3, 16, False), (9, 36, False)],
        inner: [(3, 16, False), (9, 16, False)],
    }
    assert collect_leaks(spark, [*template_items, (9, outer)], expected) == expected


def test_slot_heavy_windows_count_when_alignment_has_enough_words(spark):
    money_template = (
        "{} has ${}, {} has ${} and {} has ${}. How much money do they have?"
    )
    votes_template = "{} got {}%, {} got {}%, {} got {}% of all the {} votes that were cast in {} towns"
    items = [
        (1, money_template.format("Tom", 5, "Mary", 7, "John", 9)),
        (2, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 which of these is prime"),
        (3, votes_template.format("Tom", 5, "Mary", 7, "John", 9, 100, 4)),
    ]
    numbers = "9 8 7 6 5 4 3 2 1 0 19 18 17 16"
    expected = {
        items[0][1]: [(1, 19, False)],
        money_template.format("Ann", 6, "Bob", 8, "Sam", 2): [(1, 19, True)],
        money_template.format("Ann", 6, "Ann", 8, "Sam", 2): [],
        numbers: [],
        f"{numbers} which of these": [],
        f"{numbers} which of these is prime": [(2, 19, True)],
        votes_template.format("Ann", 1, "Ann", 2, "Sam", 3, 200, 6): [(3, 16, True)],
    }
    assert collect_leaks(spark, items, expected) == expected


def test_empty_benchmark_produces_no_leaks(spark):
    result = find_leaks(
        documents(spark, [(1, ORIGINAL_QUESTION)]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert to_multiset(result.select("contaminated", "leaks")) == to_multiset(
        [(False, [])]
    )


def test_report_flags_documents_containing_benchmark_items(spark, typical_dir):
    expected = connect_duckdb(typical_dir).sql(
        """SELECT doc_id, coalesce(bool_or(contains(upper(d.text), upper(b.text))), false)
           FROM documents d, benchmark b GROUP BY doc_id"""
    )
    result = queries.benchmark_decontamination(spark, typical_dir)
    assert to_multiset(result.select("doc_id", "contaminated")) == to_multiset(
        expected.fetchall()
    )
