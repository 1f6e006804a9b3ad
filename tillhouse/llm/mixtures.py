"""Estimation of each text's language mixture from its per-segment likelihoods.

Each segment is assumed to have one language, sampled from the text's mixture proportions. These are
fitted for many texts at once with expectation-maximisation (EM). Arrays have one row per language.
"""

import numpy as np

from tillhouse.llm.chunks import Chunks

_EM_ITERATIONS = 10


def fit_proportions(
    likelihoods: np.ndarray, segments: Chunks, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's proportions and log-likelihood. Initial weights of 0 stay 0."""
    proportions = initial_weights / initial_weights.sum(axis=0)
    shares = segments.shares
    for _ in range(_EM_ITERATIONS):
        joint = likelihoods * proportions.repeat(segments.counts, axis=1)
        proportions = segments.sum_by_text(joint * (shares / joint.sum(axis=0)), axis=1)
    marginal = (likelihoods * proportions.repeat(segments.counts, axis=1)).sum(axis=0)
    return proportions, segments.sum_by_text(np.log(marginal))


def select_mixture(
    likelihoods: np.ndarray, segments: Chunks, penalty: float
) -> np.ndarray:
    """Return the proportions for the language subset with the highest penalised likelihood.

    Languages are added in descending order of their proportions in a fit over all languages. Each
    costs `penalty` plus half the log of the segment count, as in the Bayesian information criterion.
    """
    uniform_weights = np.ones((len(likelihoods), len(segments.counts)))
    full_proportions, _ = fit_proportions(likelihoods, segments, uniform_weights)
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    cost = penalty + np.log(segments.counts) / 2

    best_proportions = full_proportions
    best_score = np.full(len(segments.counts), -np.inf)
    # No subset can fit better than assigning every segment its most likely language.
    upper_bound = segments.sum_by_text(np.log(likelihoods.max(axis=0)))
    for size in range(1, len(likelihoods) + 1):
        if (upper_bound - size * cost <= best_score).all():
            break
        proportions, log_likelihood = fit_proportions(
            likelihoods, segments, uniform_weights * (ranks < size)
        )
        score = log_likelihood - size * cost
        best_proportions = np.where(score > best_score, proportions, best_proportions)
        best_score = np.maximum(score, best_score)
    return best_proportions


def expected_shares(
    likelihoods: np.ndarray, segments: Chunks, proportions: np.ndarray
) -> np.ndarray:
    """Return each text's expected language shares, smoothed by a uniform prior weighted as one segment."""
    prior = proportions * (segments.counts - 1) + 1 / len(likelihoods)
    joint = likelihoods * prior.repeat(segments.counts, axis=1)
    return segments.sum_by_text(joint * (segments.shares / joint.sum(axis=0)), axis=1)
