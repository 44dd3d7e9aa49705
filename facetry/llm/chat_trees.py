"""Pack conversations into prefix trees, so that a model processes shared prefixes only once.

Conversations that share their first turn are range-partitioned and sorted by their turn hashes,
which co-locates equal prefixes while spreading a very common one over many tasks. The others have
no prefix to share, so they skip that shuffle. Consecutive conversations with the same first turn
are added to one tree until it is full. A tree's turns are serialized depth-first. A turn's position
ids continue from its parent's, and it attends only to itself and its ancestors' intervals, so each
path is equivalent to the standalone conversation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from facetry.frames import alias_columns, record
from facetry.llm.arrays import sizes_to_offsets, list_array, batch_slices, concat_ranges
from facetry.llm.batches import MAX_BATCH_BYTES
from facetry.llm.bpe import Vocabulary
from facetry.llm.chat_template import MARKERS, escape, read_turns, unescape
from facetry.llm.columns import text_or_empty
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

LOSS_ROLE = "assistant"

_TREES_PER_BATCH = 128
_TOKENS_PER_READ_BATCH = 1 << 18
_PER_TOKEN_COLUMNS = ("token_ids", "position_ids", "loss_mask")
_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start: int, end: int, ancestors: array<struct<start: int, end: int>>, conversations: int
    >>,
    conversations array<struct<conv_id: {id_type}, last_turn: int>>
"""
_CONVERSATION_SCHEMA = """
    conv_id {id_type}, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""


def build_chat_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one element per token. The markers use
    the three ids after the vocabulary, and the mask covers the assistant's text. ``turns`` holds
    each turn's token range (end exclusive), its ``ancestors`` and the number of ``conversations``
    that share it, which is its loss weight. ``conversations`` holds each conversation's last turn.

    A conversation is never split: it must fit in a task's memory, and may exceed ``max_tokens`` in
    a tree of its own. A null role or text is treated as empty. Turns are ordered by number (nulls
    last), then by role and text. Duplicate rows are kept as separate turns. Rows with a null id
    form one conversation. Other columns are ignored, and empty input produces no trees.
    """
    id_type = turns.select("conv_id").schema[0].dataType.simpleString()
    turn_struct = record(
        number=record(is_missing=F.isnull("turn"), turn=F.col("turn")),
        role=text_or_empty("role"),
        text=text_or_empty("text"),
    )
    # Unlike the id, its hash is never null, so the aggregation and both joins share one shuffle.
    keyed = turns.select(
        "conv_id", *alias_columns(key=F.xxhash64("conv_id"), said=turn_struct)
    )
    size = F.sum(F.octet_length("said.text") + F.octet_length("said.role") + 1)
    conversations = (
        keyed.repartition("key")
        .groupBy("key", "conv_id")
        .agg(*alias_columns(turns=F.sort_array(F.collect_list("said")), size=size))
    )
    candidate_keys = materialize(_find_shared_prefix_candidates(keyed))
    columns = [
        "conv_id",
        "size",
        *alias_columns(roles=F.col("turns.role"), texts=F.col("turns.text")),
    ]
    turn_hashes = F.transform(
        "turns", lambda turn: F.xxhash64(turn["role"], turn["text"])
    )
    sorted_candidates = (
        conversations.join(candidate_keys, "key", "left_semi")
        .select(*columns, turn_hashes.alias("path"))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    singletons = conversations.join(candidate_keys, "key", "left_anti").select(*columns)
    limits = {"max_tokens": max_tokens, "max_conversations": max_conversations}
    write_trees = partial(_write_trees, vocabulary=vocabulary, **limits)
    to_trees = partial(
        _map_batches, convert=write_trees, fields=_TREE_SCHEMA.format(id_type=id_type)
    )
    return to_trees(sorted_candidates.drop("path")).union(to_trees(singletons))


def _find_shared_prefix_candidates(keyed: DataFrame) -> DataFrame:
    """Return the ``key`` of every conversation that may share its first turn with another.

    Only hashes are shuffled. If several turns tie for the lowest number, each is a candidate.
    """
    hashed_turn = record(
        number=F.col("said.number"), opening=F.xxhash64("said.role", "said.text")
    )
    sorted_turns = keyed.groupBy("key", "conv_id").agg(
        F.sort_array(F.collect_set(hashed_turn)).alias("all")
    )
    first_turns = F.filter(
        "all", lambda turn: turn["number"] == F.col("all")[0]["number"]
    )
    first_hashes = materialize(
        sorted_turns.select("key", F.explode(first_turns["opening"]).alias("opening"))
    )
    shared_hashes = (
        first_hashes.groupBy("opening").count().where("count > 1").select("opening")
    )
    return lookup_join(
        first_hashes, materialize(shared_hashes), ["opening"], "left_semi"
    ).select("key")


def read_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation as a model sees it, from the tokens its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` and the ``loss_text`` selected by the
    loss mask; the last two are unescaped. Fails if a conversation's position ids are not
    consecutive from 0.
    """
    id_type = (
        trees.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )
    read_trees = partial(_read_trees, vocabulary=vocabulary)
    return _map_batches(trees, read_trees, _CONVERSATION_SCHEMA.format(id_type=id_type))


def _map_batches(source: DataFrame, convert: Callable, fields: str) -> DataFrame:
    schema = StructType.fromDDL(fields)
    return source.mapInArrow(partial(convert, schema=to_arrow_schema(schema)), schema)


@dataclass
class _Turn:
    """A tree node: a turn's tokens, loss mask, children and the conversations that end at it."""

    tokens: np.ndarray
    is_learned: np.ndarray
    children: dict[bytes, "_Turn"] = field(default_factory=dict)
    ending: list = field(default_factory=list)
    conversations: int = 0


class _Tree:
    def __init__(self):
        self._openings: dict[bytes, _Turn] = {}
        self._tokens = self.conversations = 0

    def has_room(self, turns: list[_Turn], max_tokens: int) -> bool:
        """Return whether a conversation shares the root and its new turns fit the token limit."""
        children = self._openings
        for depth, turn in enumerate(turns):
            node = children.get(turn.tokens.tobytes())
            if node is None:
                added_tokens = sum(len(new_turn.tokens) for new_turn in turns[depth:])
                return depth > 0 and self._tokens + added_tokens <= max_tokens
            children = node.children
        return True

    def add(self, conv_id, turns: list[_Turn]) -> None:
        children = self._openings
        for turn in turns:
            node = children.setdefault(turn.tokens.tobytes(), turn)
            self._tokens += len(turn.tokens) * (node is turn)
            node.conversations += 1
            children = node.children
        node.ending.append(conv_id)
        self.conversations += 1

    def flatten(self) -> dict:
        """Serialize the tree to a ``_TREE_SCHEMA`` row, merging adjacent ancestor intervals."""
        visited = []
        positions = []
        turns = []
        last_turns = []
        start = 0
        stack = [(root, 0, []) for root in self._openings.values()]
        while stack:
            turn, position, ancestors = stack.pop()
            end, next_position = start + len(turn.tokens), position + len(turn.tokens)
            last_turns += [(conv_id, len(turns)) for conv_id in turn.ending]
            turns.append((start, end, ancestors, turn.conversations))
            visited.append(turn)
            positions.append(np.arange(position, next_position, dtype=np.int32))
            if ancestors and ancestors[-1][1] == start:
                child_ancestors = [*ancestors[:-1], (ancestors[-1][0], end)]
            else:
                child_ancestors = [*ancestors, (start, end)]
            stack += [
                (child, next_position, child_ancestors)
                for child in reversed(turn.children.values())
            ]
            start = end
        return {
            "token_ids": np.concatenate([turn.tokens for turn in visited]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.is_learned for turn in visited]),
            "turns": turns,
            "conversations": last_turns,
        }


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def _tokenize_conversations(
    conversations: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[tuple]:
    """Return each conversation's id and tokenized turns, which are views of one shared array."""
    roles, texts = (
        conversations[name].flatten().to_pylist() for name in ("roles", "texts")
    )
    headers, bodies = (
        vocabulary.encode(pa.array(map(escape, strings), pa.large_string()))
        for strings in (roles, texts)
    )
    header_sizes = _list_lengths(headers)
    body_sizes = _list_lengths(bodies)
    offsets = sizes_to_offsets(header_sizes + body_sizes + len(MARKERS))
    start_idx = offsets[:-1]
    sep_idx = offsets[:-1] + 1 + header_sizes
    end_idx = offsets[1:] - 1
    tokens = np.empty(offsets[-1], np.int32)
    loss_mask = np.zeros(offsets[-1], bool)
    for marker_id, indices in enumerate(
        (start_idx, sep_idx, end_idx), start=vocabulary.size
    ):
        tokens[indices] = marker_id
    body_idx = concat_ranges(sep_idx + 1, body_sizes)
    tokens[concat_ranges(start_idx + 1, header_sizes)], tokens[body_idx] = (
        headers.flatten(),
        bodies.flatten(),
    )
    loss_mask[body_idx] = np.repeat([role == LOSS_ROLE for role in roles], body_sizes)

    turns = [_Turn(tokens[a:b], loss_mask[a:b]) for a, b in pairwise(offsets.tolist())]
    grouped_turns = (
        turns[a:b]
        for a, b in pairwise(
            sizes_to_offsets(_list_lengths(conversations["roles"])).tolist()
        )
    )
    return zip(conversations["conv_id"].to_pylist(), grouped_turns, strict=True)


def _write_trees(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, **settings
) -> Iterator[pa.RecordBatch]:
    def to_arrow_array(values: Sequence, arrow_field: pa.Field) -> pa.Array:
        if arrow_field.name in _PER_TOKEN_COLUMNS:
            return list_array(
                np.concatenate(values), sizes_to_offsets(list(map(len, values)))
            )
        return pa.array(values, arrow_field.type)

    for trees in batched(_build_trees(batches, **settings), _TREES_PER_BATCH):
        columns = [to_arrow_array([tree[f.name] for tree in trees], f) for f in schema]
        yield pa.record_batch(columns, schema=schema)


def _build_trees(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[dict]:
    tree = _Tree()
    for batch in batches:
        for batch_slice in batch_slices(batch["size"].to_numpy(), MAX_BATCH_BYTES):
            for conv_id, turns in _tokenize_conversations(
                batch[batch_slice], vocabulary
            ):
                fits = tree.conversations < max_conversations and tree.has_room(
                    turns, max_tokens
                )
                if tree.conversations and not fits:
                    yield tree.flatten()
                    tree = _Tree()
                tree.add(conv_id, turns)
    if tree.conversations:
        yield tree.flatten()


def _iter_attended_tokens(
    trees: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ids, attended token indices into the batch, and offsets per slice of conversations."""
    conversations = trees["conversations"].flatten()
    tree_idx = np.repeat(np.arange(len(trees)), _list_lengths(trees["conversations"]))
    turn_offsets = sizes_to_offsets(_list_lengths(trees["turns"]))[tree_idx]
    token_offsets = sizes_to_offsets(_list_lengths(trees["token_ids"]))[tree_idx]
    last_turns = (
        trees["turns"]
        .flatten()
        .take(turn_offsets + conversations.field("last_turn").to_numpy())
    )
    ancestors = last_turns.field("ancestors").flatten()
    counts = _list_lengths(last_turns.field("ancestors"))
    starts, ends = (
        np.insert(
            ancestors.field(bound).to_numpy(),
            counts.cumsum(),
            last_turns.field(bound).to_numpy(),
        )
        + np.repeat(token_offsets, counts + 1)
        for bound in ("start", "end")
    )
    span_offsets = sizes_to_offsets(counts + 1)
    sizes = np.diff(sizes_to_offsets(ends - starts)[span_offsets])
    for batch_slice in batch_slices(sizes, _TOKENS_PER_READ_BATCH):
        spans = slice(span_offsets[batch_slice.start], span_offsets[batch_slice.stop])
        token_idx = concat_ranges(starts[spans], ends[spans] - starts[spans])
        yield conversations.field("conv_id")[batch_slice], token_idx, sizes_to_offsets(
            sizes[batch_slice]
        )


def _read_trees(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    decode = vocabulary.decoder([marker.encode() for marker in MARKERS])

    def decode_texts(ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        return [text.decode() for text in decode(list_array(ids, offsets)).to_pylist()]

    for trees in filter(len, batches):
        tokens, positions, loss_mask = (
            np.asarray(trees[name].flatten()) for name in _PER_TOKEN_COLUMNS
        )
        for conv_ids, token_idx, offsets in _iter_attended_tokens(trees):
            is_invalid = positions[token_idx] != concat_ranges(
                np.zeros(len(conv_ids), int), np.diff(offsets)
            )
            if is_invalid.any():
                invalid_id = conv_ids[
                    np.searchsorted(offsets, is_invalid.argmax(), "right") - 1
                ]
                raise ValueError(f"conversation {invalid_id} has broken position ids")
            ids, mask = tokens[token_idx], loss_mask[token_idx]
            formatted = decode_texts(ids, offsets)
            raw_loss_texts = decode_texts(ids[mask], sizes_to_offsets(mask)[offsets])
            turns = list(map(read_turns, formatted))
            loss_texts = list(map(unescape, raw_loss_texts))
            yield pa.record_batch(
                [conv_ids, formatted, turns, loss_texts], schema=schema
            )
