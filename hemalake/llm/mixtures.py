"""Select mixture components and estimate their weights for each text in a batch (after Lui, Lau and Baldwin, 2014).

``likelihoods`` has shape (n_components, n_words), with the words of all texts concatenated. ``word_counts`` gives
the number of words in each text, which must be at least one. Mixture weights have shape (n_components, n_texts).
"""

from __future__ import annotations

import numpy as np

from hemalake.llm.arrays import list_offsets

# A text's estimate has converged once no weight changes by more than this in one iteration.
TOLERANCE = 1e-3
MAX_STEPS = 200


def estimate_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, component_mask: np.ndarray
) -> np.ndarray:
    """Estimate each text's maximum-likelihood mixture weights over the components in ``component_mask``.

    Uses expectation-maximization (EM): each iteration computes every component's responsibility for each word,
    then sets the component's weight to its mean responsibility over the text.
    """
    weights = component_mask / component_mask.sum(axis=0)
    active = np.arange(len(word_counts))
    for _ in range(MAX_STEPS):
        if not active.size:
            break
        joint = likelihoods * np.repeat(weights[:, active], word_counts, axis=1)
        new_weights = sum_per_text(joint / joint.sum(axis=0), word_counts) / word_counts
        unconverged = np.abs(new_weights - weights[:, active]).max(axis=0) > TOLERANCE
        weights[:, active] = new_weights
        likelihoods = likelihoods[:, np.repeat(unconverged, word_counts)]
        word_counts = word_counts[unconverged]
        active = active[unconverged]
    return weights


def select_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Greedily select components to maximize log-likelihood minus their ``penalties``, and return their weights.

    Selection starts from the best single component. The others are tried in descending order of their weight in the
    full mixture, and each is kept if refitting with it improves the penalized score. Ties go to the lower row index.
    """
    text_indices = np.arange(len(word_counts))
    single_scores = sum_per_text(np.log(likelihoods), word_counts) - penalties
    weights = np.zeros_like(single_scores)
    best_scores = single_scores.max(axis=0)
    weights[single_scores.argmax(axis=0), text_indices] = 1

    full_weights = estimate_shares(
        likelihoods, word_counts, np.ones_like(single_scores)
    )
    upper_bound = _log_likelihood(likelihoods, word_counts, full_weights)
    for candidate in np.argsort(-full_weights, axis=0, kind="stable"):
        component_mask = weights > 0
        is_new = ~component_mask[candidate, text_indices]
        component_mask[candidate, text_indices] = True
        total_penalty = (penalties * component_mask).sum(axis=0)
        # The full mixture bounds the likelihood of any subset, so most trials can be pruned without fitting.
        can_improve = is_new & (upper_bound - total_penalty > best_scores)
        trial_likelihoods = likelihoods[:, np.repeat(can_improve, word_counts)]
        trial_weights = estimate_shares(
            trial_likelihoods, word_counts[can_improve], component_mask[:, can_improve]
        )
        scores = (
            _log_likelihood(trial_likelihoods, word_counts[can_improve], trial_weights)
            - total_penalty[can_improve]
        )
        improved = scores > best_scores[can_improve]
        (
            weights[:, text_indices[can_improve][improved]],
            best_scores[text_indices[can_improve][improved]],
        ) = (trial_weights[:, improved], scores[improved])
    return weights


def sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum each row over the words of each text."""
    return np.add.reduceat(values, list_offsets(word_counts)[:-1], axis=1)


def _log_likelihood(
    likelihoods: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    marginals = (likelihoods * np.repeat(weights, word_counts, axis=1)).sum(
        axis=0, keepdims=True
    )
    return sum_per_text(np.log(marginals), word_counts)[0]
