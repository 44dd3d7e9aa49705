"""Detect PII with weak supervision, using only Spark's built-in functions.

Regexes generate candidate spans. Labelers vote on each span based on its format, gazetteers and
context, or abstain. One pass counts the vote patterns over the whole corpus; from those counts,
expectation-maximisation estimates each labeler's reliability for each PII kind, and a span
classifier is trained on the resulting soft labels. A second pass applies the classifier to each
row without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.frames import literal_lookup, record
from facetry.functions.arrays import true_condition_names
from facetry.llm.columns import let, exclusive_prefix_sums, text_or_empty
from facetry.llm.pii_kinds import COUNTER_CUES, PII_KINDS, PiiKind, any_word_pattern
from facetry.llm.weak_labels import (
    NO_VOTES,
    VotePatternCount,
    estimate_reliabilities,
    train_classifier,
)

BASE_KINDS = [kind.name for kind in PII_KINDS if kind.is_base]
LABELERS = (
    "layout",
    "checksum",
    "gazetteer",
    "stop_list",
    "cue",
    "counter_cue",
    "boundary",
)

_CONTEXT_CHARS = 32

# The first control character delimits matches. Existing occurrences in the text are replaced
# beforehand with the second, which every pattern treats the same way.
_FENCE, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and span classifier weights for each PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, dict[str, float]]


class _Candidate(NamedTuple):
    """A match with its start offset and context, bounded by adjacent matches of the same kind."""

    value: Column
    start: Column
    before: Column
    after: Column


def fit_pii_model(docs: DataFrame, text_column: str = "text") -> PiiModel:
    """Fit a model on all candidate spans. If there are none, labelers are weighted equally.

    Collects one row per combination of kind, votes and features to the driver (under 140,000).
    """

    def build_example(kind: PiiKind, candidate: _Candidate) -> Column:
        votes = _apply_labelers(kind, candidate)
        features = _extract_features(candidate)
        return record(kind=F.lit(kind.name), votes=votes, traits=features)

    candidates_df = docs.select(
        F.inline(_map_candidates(text_or_empty(text_column), build_example))
    )
    counts_by_kind = {kind.name: [] for kind in PII_KINDS}
    for kind, *fields in sorted(
        candidates_df.groupBy("kind", "votes", "traits").count().collect()
    ):
        counts_by_kind[kind].append(VotePatternCount(*fields))
    reliabilities = {
        name: estimate_reliabilities(counts, LABELERS)
        for name, counts in counts_by_kind.items()
    }
    weights = {
        name: train_classifier(counts_by_kind[name], estimates)
        for name, estimates in reliabilities.items()
    }
    return PiiModel(reliabilities, weights)


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans``, an array of (``kind``, ``start``, ``end``, ``probability``) structs.

    Offsets are zero-based, in code points, with an exclusive end. Spans are ordered by kind, as in
    ``PII_KINDS``, then by start; spans of different kinds may overlap. Email addresses, IP
    addresses, card numbers and international phone numbers are included if and only if they pass
    validation. Other spans are included if their predicted probability exceeds ``min_probability``.

    A null or empty text has no spans. Rows are processed independently, so duplicate rows are
    preserved and empty input stays empty.
    """

    def classify_candidate(kind: PiiKind, candidate: _Candidate) -> Column:
        weights = literal_lookup(model.weights[kind.name], "double")
        votes = let(
            _apply_labelers(kind, candidate),
            lambda raw_votes: F.when(F.size(raw_votes) > 0, raw_votes).otherwise(
                F.array(F.lit(NO_VOTES))
            ),
        )
        log_odds = F.aggregate(
            F.concat(votes, _extract_features(candidate)),
            F.lit(0.0),
            lambda acc, feature: acc + F.coalesce(weights[feature], F.lit(0.0)),
        )
        span = record(
            kind=F.lit(kind.name),
            start=candidate.start,
            end=candidate.start + F.length(candidate.value),
            probability=1 / (1 + F.exp(-log_odds)),
        )
        if not kind.is_base:
            return let(
                span,
                lambda scored: F.when(scored["probability"] > min_probability, scored),
            )
        return F.when(kind.is_valid(candidate.value), span) if kind.is_valid else span

    spans = F.array_compact(
        _map_candidates(text_or_empty(text_column), classify_candidate)
    )
    return docs.withColumn("pii_spans", spans)


def _map_candidates(
    text: Column, func: Callable[[PiiKind, _Candidate], Column]
) -> Column:
    """Apply ``func`` to each kind's leftmost non-overlapping matches and return a single array."""

    def map_kind(kind: PiiKind, text: Column) -> Column:
        # Segments alternate between unmatched text and matches, with unmatched text at both ends.
        delimited = F.regexp_replace(text, kind.pattern, f"{_FENCE}$0{_FENCE}")
        return let(
            F.split(delimited, _FENCE),
            lambda segments: F.when(F.size(segments) > 1, map_matches(kind, segments)),
        )

    def map_matches(kind: PiiKind, segments: Column) -> Column:
        def build_candidate(index: Column, starts: Column) -> _Candidate:
            before = F.right(segments[index - 1], F.lit(_CONTEXT_CHARS))
            return _Candidate(
                segments[index], starts[index], before, segments[index + 1].substr(1, 1)
            )

        match_indices = F.sequence(F.lit(1), F.size(segments) - 2, F.lit(2))
        return let(
            exclusive_prefix_sums(
                F.transform(segments, lambda segment: F.length(segment))
            ),
            lambda starts: F.transform(
                match_indices, lambda i: func(kind, build_candidate(i, starts))
            ),
        )

    def map_all_kinds(text: Column) -> Column:
        prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))
        return let(
            F.array(*map(text.rlike, prefilters)),
            lambda matched: F.array(
                *[
                    F.when(matched[prefilters.index(kind.needs)], map_kind(kind, text))
                    for kind in PII_KINDS
                ]
            ),
        )

    sanitized = F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN))
    return F.flatten(F.array_compact(let(sanitized, map_all_kinds)))


def _apply_labelers(kind: PiiKind, candidate: _Candidate) -> Column:
    value, _, before, after = candidate

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?<!\p{{L}}){any_word_pattern(cues.split())}(?!\p{{L}}).{{0,16}}\z"
        )

    is_valid = kind.is_valid(value) if kind.is_valid else F.lit(None).cast("boolean")
    votes = {
        "+layout": value.rlike(kind.layout),
        "+checksum": is_valid,
        "-checksum": ~is_valid,
        "+gazetteer": value.rlike(kind.known),
        "-stop_list": value.rlike(kind.impersonal),
        "+cue": is_preceded_by(kind.cues),
        "-counter_cue": is_preceded_by(COUNTER_CUES),
        "-boundary": before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"[\p{L}\p{N}]"),
    }
    return true_condition_names(**votes)


def _extract_features(candidate: _Candidate) -> Column:
    """Return the classifier's non-vote features: length, digit ratio and left context type."""
    value, before = candidate.value, candidate.before
    digit_ratio = F.regexp_count(value, F.lit("[0-9]")) / F.length(value)
    context_type = (
        F.when(before.rlike(r"""[:=]\s*["']?\z"""), "assigned")
        .when(before.rlike(r"(?:\A|[.!?\n])\s*\z"), "opening")
        .when(before.endswith(" "), "inline")
        .otherwise("attached")
    )
    return F.array(
        F.format_string(
            "length %d", F.least(F.floor(F.log2(F.length(value))), F.lit(6))
        ),
        F.format_string("digits %d", F.ceil(2 * digit_ratio)),
        context_type,
    )
