"""Unsupervised estimation of match weights for record linkage.

Implements the Fellegi-Sunter model (1969). Each comparison of a pair yields an agreement level.
Comparisons are conditionally independent given the match status, and a level has probability ``m``
among matches and ``u`` among non-matches. Expectation-maximization (EM) fits both to the counts of
agreement patterns, whose number doesn't grow with the number of pairs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of the initial m as a pseudo-count of matches. Stabilizes the fit when matches are few.
_PRIOR_MATCHES = 20
_INITIAL_MATCHES_PER_RECORD = 0.01
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class MatchWeights:
    """The ``match_rate`` among all possible pairs, and ``m`` and ``u`` by comparison and level."""

    match_rate: float
    m: dict[str, np.ndarray]
    u: dict[str, np.ndarray]

    def probability(self) -> Column:
        """Return a pair's match probability. See :func:`fit_match_weights` for the input schema."""
        log_odds = F.lit(float(np.log2(self.match_rate / (1 - self.match_rate))))
        for name in self.m:
            level = F.col(name)["level"]
            log_m, log_u = (
                F.get(F.lit(np.log2(p[name]).tolist()), level) for p in (self.m, self.u)
            )
            log_odds += F.coalesce(
                log_m + F.coalesce(F.col(name)["rarity"], -log_u), F.lit(0.0)
            )
        return 1 / (1 + F.pow(2.0, -log_odds))


def fit_match_weights(
    pairs: DataFrame, n_records: int, initial_m: Mapping[str, Sequence[float]]
) -> MatchWeights:
    """Fit weights for the comparisons in ``initial_m``, starting from its ``m`` probabilities.

    Each comparison in ``pairs`` is a struct column. Its ``level`` is zero-based, or null if a value
    is missing. Its ``rarity``, if not null, is the rounded ``-log2(u)`` for this pair. This is a
    term frequency adjustment: two people are more likely to share a common name than a rare one.

    Pairs with ``is_random`` are a random sample, used to estimate ``u`` for frequent levels. The
    rest are candidate pairs, used to estimate it for rare levels. Pairs absent from ``pairs`` are
    treated as non-matches.
    """
    names = list(initial_m)
    patterns = sorted(pairs.groupBy("is_random", *names).count().collect(), key=str)
    counts = np.array([row["count"] for row in patterns], float)
    random_counts = counts * [row.is_random for row in patterns]
    levels, rarities = (
        {
            name: np.array([row[name][field] for row in patterns], float)
            for name in names
        }
        for field in ("level", "rarity")
    )
    one_hot = {n: levels[n][:, None] == np.arange(len(initial_m[n])) for n in names}
    prior_m = {name: np.array(initial_m[name]) for name in names}
    sampled_u = {
        name: _normalize_counts(random_counts @ one_hot[name]) for name in names
    }
    n_possible_pairs = max(n_records * (n_records - 1) / 2, 1) + 2

    def m_step(
        matches: np.ndarray, non_matches: np.ndarray, n_matches: float
    ) -> MatchWeights:
        return MatchWeights(
            (n_matches + 1) / n_possible_pairs,
            {
                n: _normalize_counts(matches @ one_hot[n] + _PRIOR_MATCHES * prior_m[n])
                for n in names
            },
            {
                n: np.maximum(
                    sampled_u[n], (non_matches @ one_hot[n] + 1) / n_possible_pairs
                )
                for n in names
            },
        )

    def e_step(weights: MatchWeights) -> np.ndarray:
        odds = np.full(len(counts), weights.match_rate / (1 - weights.match_rate))
        for name in names:
            m = one_hot[name] @ weights.m[name]
            u = one_hot[name] @ weights.u[name]
            u = np.where(np.isnan(rarities[name]), u, 0.5 ** rarities[name])
            odds *= np.divide(m, u, out=np.ones_like(m), where=m > 0)
        return odds / (1 + odds)

    candidate_counts = counts - random_counts
    match_probs = np.zeros(len(counts))
    weights = m_step(match_probs, match_probs, _INITIAL_MATCHES_PER_RECORD * n_records)
    for _ in range(_MAX_ITERATIONS):
        prev_probs = match_probs
        match_probs = e_step(weights)
        matches = candidate_counts * match_probs
        weights = m_step(matches, candidate_counts - matches, matches.sum())
        if np.allclose(prev_probs, match_probs, rtol=0, atol=_TOLERANCE):
            break
    return weights


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / max(counts.sum(), 1)
