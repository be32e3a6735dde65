"""Heuristic labelling functions and a label model that learns their accuracy without ground truth.

The model follows Dawid and Skene (1979): labelling functions vote independently given a document's
latent class, each with one accuracy on good documents and another on bad ones. Expectation-
maximisation needs only the count of each vote combination, which Spark aggregates over the whole
corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, when

from chartsweep.llm.boosting import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# With three possible votes per function, at most 1,594,323 combinations reach the driver.
MAX_LABELLING_FUNCTIONS = 13

# Priors, weighted by a pseudo-count of documents. They fix which latent class is good and which is
# bad, and prevent extreme estimates on a tiny or uniform corpus.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 20

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes ``BAD`` if the SQL condition ``objects`` is true, else ``GOOD``.

    It abstains if the text has fewer than ``min_words`` words or the condition is null.
    """

    name: str
    objects: str
    min_words: int = 1

    def vote(self) -> Column:
        """Return the vote as a column expression over the features from ``text_features``."""
        is_bad = expr(self.objects)
        has_min_words = col("words") >= self.min_words
        return (
            when(has_min_words & is_bad, BAD)
            .when(has_min_words & ~is_bad, GOOD)
            .otherwise(ABSTAIN)
        )


# Heuristics specific to western languages abstain on non-Latin scripts.
DEFAULT_LABELLING_FUNCTIONS = (
    LabellingFunction(
        "few_plain_words", "if(non_latin < 0.3, plain < 0.7, NULL)", min_words=3
    ),
    LabellingFunction("loose_symbols", "letterless > 0.2", min_words=3),
    LabellingFunction("decorated_words", "decorated > 0.25", min_words=2),
    LabellingFunction("shouting", "capitals > 0.5", min_words=5),
    LabellingFunction(
        "no_function_words",
        "if(non_latin < 0.3, function_words < 0.04, NULL)",
        min_words=30,
    ),
    LabellingFunction("one_word_dominates", "top_word > 0.25", min_words=25),
    LabellingFunction("repeated_phrases", "repeated_pairs > 0.7", min_words=12),
    LabellingFunction("stammering", "echoes > 0.35", min_words=8),
    LabellingFunction("too_short", "size < 4"),
    LabellingFunction(
        "endless_words", "if(non_latin < 0.3, size > 40 * words AND entropy < 5, NULL)"
    ),
    LabellingFunction(
        "odd_entropy", "if(size >= 12, entropy < 2 OR letter_entropy > 4.5, NULL)"
    ),
    LabellingFunction(
        "unpronounceable",
        "if(size >= 60 AND non_latin < 0.3, consonant_runs > 0.4, NULL)",
    ),
)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A fitted model: document count, class prior and each function's per-class accuracy."""

    labellers: Sequence[LabellingFunction]
    documents: int
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labellers: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    ) -> LabelModel:
        """Fit the model to the votes on all rows of ``features``."""
        if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers"
            )
        votes = (
            labeller.vote().alias(f"vote_{i}") for i, labeller in enumerate(labellers)
        )
        vote_counts = np.array(
            sorted(features.groupBy(*votes).count().collect()), np.int64
        )
        vote_counts = vote_counts.reshape(-1, len(labellers) + 1)
        return cls.from_tallies(labellers, vote_counts[:, :-1], vote_counts[:, -1])

    @classmethod
    def from_tallies(
        cls,
        labellers: Sequence[LabellingFunction],
        votes: np.ndarray,
        counts: np.ndarray,
    ) -> LabelModel:
        """Fit the model from ``votes``, one row per vote combination, and their ``counts``."""
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        voted = votes != ABSTAIN
        good_counts = bad_counts = np.zeros(len(counts))
        for _ in range(_MAX_ITERATIONS):
            model = cls(
                labellers,
                int(counts.sum()),
                _smoothed_rate(
                    good_counts.sum(),
                    good_counts.sum() + bad_counts.sum(),
                    _PRIOR_GOOD_SHARE,
                ),
                _smoothed_rate(
                    good_counts @ voted_good, good_counts @ voted, _PRIOR_ON_GOOD
                ),
                _smoothed_rate(
                    bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_ON_BAD
                ),
            )
            bias, good_weights, bad_weights = model._log_odds()
            previous = good_counts
            good_counts = counts * sigmoid(
                bias + voted_good @ good_weights + voted_bad @ bad_weights
            )
            bad_counts = counts - good_counts
            if np.allclose(good_counts, previous, rtol=1e-9):
                break
        return model

    def posterior(self) -> Column:
        """Return the probability that a document is good, as an expression over its features."""
        bias, good_weights, bad_weights = self._log_odds()
        log_odds = lit(bias)
        for labeller, good_weight, bad_weight in zip(
            self.labellers, good_weights.tolist(), bad_weights.tolist()
        ):
            vote = labeller.vote()
            log_odds += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and the weights of the good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)
