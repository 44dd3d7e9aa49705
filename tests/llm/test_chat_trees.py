"""Tests for chat trees. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from facetry.llm import queries
from facetry.llm.chat_template import MARKERS, escape, unescape
from facetry.llm.chat_trees import build_chat_trees, read_conversations
from tests.llm.support import EDGE_CASE_TEXTS, sha256
from tests.support import to_multiset, make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def flatten_conversations(conversations):
    return [
        (conv_id, turn_number, *turn)
        for conv_id, turns in conversations.items()
        for turn_number, turn in enumerate(turns)
    ]


@given(
    st.lists(st.sampled_from([*MARKERS, "\\", "[", "<", "/", "s>", "INST]", "\n"])).map(
        "".join
    )
)
def test_escaping_hides_all_markers_and_is_reversible(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


def test_shared_turns_are_deduplicated(spark, vocabulary):
    prefix = [("system", "Hi"), ("user", "Go")]
    left = [*prefix, ("assistant", "A")]
    right = [*prefix, ("assistant", "B")]
    conversations = {
        1: [*left, ("user", "C")],
        2: [*right, ("user", "D")],
        3: prefix,
        4: prefix,
    }
    [tree] = build_chat_trees(
        make_df(spark, TURN_SCHEMA, flatten_conversations(conversations)), vocabulary
    ).collect()
    # Each turn consists of three markers, its role and its text; "assistant" is two tokens.
    assert to_multiset(tree.turns) == to_multiset(
        [
            (0, 5, [], 4),
            (5, 10, [(0, 5)], 4),
            (10, 16, [(0, 10)], 1),
            (16, 21, [(0, 16)], 1),
            (21, 27, [(0, 10)], 1),
            (27, 32, [(0, 10), (21, 27)], 1),
        ]
    )
    assert tree.position_ids == [*range(21), *range(10, 21)]
    assert [i for i, in_loss in enumerate(tree.loss_mask) if in_loss] == [14, 25]
    assert sorted(conversation.last_turn for conversation in tree.conversations) == [
        1,
        1,
        3,
        5,
    ]


def test_conversations_round_trip_exactly(spark, as_if_large, vocabulary):
    rng = random.Random(2)
    roles = ["user", "assistant", None, "[INST]"]
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "back\\", "<", "/s>"]
    conversations = {
        conv_id: [
            (rng.choice(roles), rng.choice(texts[: 2 + 4 * depth]))
            for depth in range(rng.randint(1, 6))
        ]
        for conv_id in [None, *range(150)]
    }
    conversations |= {
        200: [("assistant", "long " * 300_000)],
        201: [("assistant", "deep")] * 3000,
    }

    def build_expected_row(conv_id, turns):
        assistant_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )

    turns_df = make_df(
        spark, TURN_SCHEMA, flatten_conversations(conversations)
    ).repartition(3)
    result_df = queries.chat_round_trip(turns_df, vocabulary).drop("formatted_chars")
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*item) for item in conversations.items()
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark, vocabulary):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, "a", "y"),
        (1, 5, "b", "x"),
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows).withColumns(
        {"path": F.lit(1), "turns": F.lit(2)}
    )
    [conversation] = read_conversations(
        build_chat_trees(turns_df, vocabulary), vocabulary
    ).collect()
    assert conversation.turns == [("a", "y"), ("b", "x"), ("b", "x"), ("a", "last")]
    assert conversation.formatted.startswith("[INST]a[/INST]y</s>[INST]b")


def test_skewed_prefix_is_split_into_bounded_trees_across_partitions(
    spark, as_if_large, vocabulary
):
    conversations = {
        n: [("system", "Be kind."), ("user", str(max(n, 300)))] for n in range(600)
    }
    turns_df = make_df(spark, TURN_SCHEMA, flatten_conversations(conversations))
    trees_df = build_chat_trees(
        turns_df, vocabulary, max_tokens=100, max_conversations=40
    )
    sizes_df = trees_df.select(
        F.size("token_ids"), F.size("conversations"), F.spark_partition_id()
    )
    token_counts, conv_counts, partition_ids = zip(*sizes_df.collect(), strict=True)
    assert (
        max(token_counts) <= 100,
        max(conv_counts),
        sum(conv_counts),
        len(set(partition_ids)),
    ) == (True, 40, 600, 8)


def test_prefixes_are_shared_regardless_of_turn_number_and_conv_id(spark, vocabulary):
    first_turn_keys = [(1, 0), (2, 7), (3, None), (None, 0), (4, 0)]
    rows = [
        (conv_id, turn_number, "system", "Hi")
        for conv_id, turn_number in first_turn_keys
    ]
    rows += [(4, 0, "user", f"tie {n}") for n in range(9)]
    rows += [(5, 0, "user", "Other"), (5, 1, "system", "Hi"), (6, 0, "user", "Hi")]
    trees_df = build_chat_trees(make_df(spark, TURN_SCHEMA, rows), vocabulary)
    conv_id_groups = {
        frozenset(ids) for [ids] in trees_df.select("conversations.conv_id").collect()
    }
    assert conv_id_groups == {
        frozenset({1, 2, 3, 4, None}),
        frozenset({5}),
        frozenset({6}),
    }


def test_invalid_position_ids_raise_error_with_conv_id(spark, vocabulary):
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        flatten_conversations({n: [("user", f"question {n}")] for n in range(5)}),
    )
    trees_df = build_chat_trees(turns_df, vocabulary).coalesce(1)
    should_corrupt = F.array_contains("conversations.conv_id", 3)
    position_ids = F.when(should_corrupt, F.reverse("position_ids")).otherwise(
        F.col("position_ids")
    )
    with pytest.raises(PythonException, match="conversation 3 has broken position ids"):
        read_conversations(
            trees_df.withColumn("position_ids", position_ids), vocabulary
        ).collect()


def test_empty_input_produces_no_trees(spark, vocabulary):
    assert queries.chat_round_trip(
        make_df(spark, TURN_SCHEMA, []), vocabulary
    ).isEmpty()
