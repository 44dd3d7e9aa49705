"""Train a classifier with weak supervision, using noisy labeler votes instead of ground truth.

The input is a table of candidate counts for each combination of votes and traits. Spark aggregates
it over the whole corpus, and its size depends only on the labelers.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Feature for candidates on which every labeler abstained, and its prior log-odds.
NO_VOTES = "unvoted"
_NO_VOTES_LOG_ODDS = -3.0

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count.
_PRIOR_RELIABILITY = 0.85
_PRIOR_CASES = 20

# Each example is repeated with its votes masked, at this weight, so the model also uses the traits.
_HIDDEN_VOTES_WEIGHT = 0.25
_SHRINKAGE = 2.0
_NUM_ITERATIONS = 50


class VotePatternCount(NamedTuple):
    """Number of candidates with these votes (``+`` or ``-`` plus a labeler name) and traits."""

    votes: Sequence[str]
    traits: Sequence[str]
    candidates: int


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _vote_weights(reliabilities: dict[str, float]) -> dict[str, float]:
    """Return each possible vote's contribution to a candidate's log-odds."""
    weights = {NO_VOTES: _NO_VOTES_LOG_ODDS}
    for labeler, reliability in reliabilities.items():
        log_odds = math.log(reliability / (1 - reliability))
        weights |= {f"+{labeler}": log_odds, f"-{labeler}": -log_odds}
    return weights


def estimate_reliabilities(
    patterns: Sequence[VotePatternCount], labelers: Iterable[str]
) -> dict[str, float]:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Assumes independent labeler errors. Single-vote patterns are uninformative and are skipped.
    """
    reliabilities = dict.fromkeys(labelers, _PRIOR_RELIABILITY)
    multi_vote_patterns = [pattern for pattern in patterns if len(pattern.votes) > 1]
    for _ in range(_NUM_ITERATIONS):
        weights, total, correct = _vote_weights(reliabilities), Counter(), Counter()
        for votes, _, candidates in multi_vote_patterns:
            p_positive = _sigmoid(sum(weights[vote] for vote in votes))
            for vote in votes:
                total[vote[1:]] += candidates
                correct[vote[1:]] += candidates * (
                    p_positive if vote[0] == "+" else 1 - p_positive
                )
        reliabilities = {
            name: (correct[name] + _PRIOR_RELIABILITY * _PRIOR_CASES)
            / (total[name] + _PRIOR_CASES)
            for name in reliabilities
        }
    return reliabilities


def train_classifier(
    patterns: Sequence[VotePatternCount], reliabilities: dict[str, float]
) -> dict[str, float]:
    """Fit logistic regression weights for votes and traits to soft labels derived from the votes.

    Weights are regularised towards the reliability-weighted vote, and equal it if there is no data.
    """
    prior, examples = _vote_weights(reliabilities), []
    for votes, traits, candidates in patterns:
        votes = votes or [NO_VOTES]
        label = _sigmoid(sum(prior[vote] for vote in votes))
        examples.append(([*votes, *traits], label, candidates))
        examples.append(([NO_VOTES, *traits], label, _HIDDEN_VOTES_WEIGHT * candidates))
    examples_by_feature = defaultdict(list)
    for index, (features, label, count) in enumerate(examples):
        for feature in features:
            examples_by_feature[feature].append((index, label, count))

    weights = defaultdict(float, prior)
    scores = [
        sum(weights[feature] for feature in features) for features, _, _ in examples
    ]
    for _ in range(_NUM_ITERATIONS):
        for feature, feature_examples in examples_by_feature.items():
            gradient = _SHRINKAGE * (prior.get(feature, 0) - weights[feature])
            hessian = _SHRINKAGE
            for index, label, count in feature_examples:
                predicted = _sigmoid(scores[index])
                gradient += count * (label - predicted)
                hessian += count * predicted * (1 - predicted)
            step = max(-1, min(1, gradient / hessian))
            weights[feature] += step
            for index, _, _ in feature_examples:
                scores[index] += step
    return dict(weights)
