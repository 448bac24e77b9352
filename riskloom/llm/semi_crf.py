"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling of a token sequence is a set of non-overlapping labelled segments; tokens outside any
segment score 0. A segment's score is the sum of its feature weights, and features may depend on the
whole segment. Adjacent segments add a transition weight. Dynamic programming over segment ends
selects boundaries and labels jointly, in time proportional to the number of candidate segments.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, sizes_to_parent_indices


class Segments(NamedTuple):
    """The candidate segments of a sequence, each with token bounds and a row of feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """Candidate segments and the ground truth as (candidate index, label index) pairs."""

    segments: Segments
    truth: list[tuple[int, int]]


class SemiCrf(NamedTuple):
    """Weights by (feature, label), and transitions by (label, next label) for adjacent segments."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each label."""
        return self.weights.take(features.T, axis=0).sum(axis=0, dtype=np.float64)

    def best_labelling(
        self, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the highest-scoring labelling as (candidate, label) pairs, by Viterbi decoding."""
        candidates, labels = np.nonzero(self.can_win(scores))
        order = np.argsort(ends[candidates], kind="stable")
        # Each path is a tuple of (score, last segment, last label, backpointer).
        best_ends = [0]
        best_paths = [(0.0, None, None, None)]
        paths_by_end = defaultdict(list)
        for candidate, label in zip(candidates[order].tolist(), labels[order].tolist()):
            start, end = int(starts[candidate]), int(ends[candidate])
            nonadjacent = best_paths[bisect_right(best_ends, max(start - 1, 0)) - 1]
            adjacent = [
                (prev[0] + self.transitions[prev[2], label], prev)
                for prev in paths_by_end[start]
            ]
            score, backpointer = max(
                [(nonadjacent[0], nonadjacent), *adjacent], key=lambda option: option[0]
            )
            path = (score + scores[candidate, label], candidate, label, backpointer)
            paths_by_end[end].append(path)
            if path[0] > best_paths[-1][0]:
                best_ends.append(end)
                best_paths.append(path)
        labelling, path = [], best_paths[-1]
        while path[3] is not None:
            labelling.append(path[1:3])
            path = path[3]
        return labelling[::-1]

    def can_win(self, scores: np.ndarray) -> np.ndarray:
        """Return a pruning mask: False where a segment cannot raise the score with any neighbours."""
        return scores + 2 * max(self.transitions.max(), 0) > 0

    def expectations(
        self,
        sequence_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (segment, label) marginals and expected transition counts for a batch."""
        length = ends.max()
        alpha_start, alpha_end, log_z = _forward(
            sequence_ids, starts, ends, scores, self.transitions, length
        )
        beta_end, beta_start, _ = _forward(
            sequence_ids,
            length - ends,
            length - starts,
            scores,
            self.transitions.T,
            length,
        )
        context_scores = (
            alpha_start[starts, sequence_ids] + beta_end[length - ends, sequence_ids]
        )
        transition_scores = (
            alpha_end[..., None] + self.transitions + beta_start[::-1, :, None, :]
        )
        return (
            np.exp(context_scores + scores - log_z[sequence_ids, None]),
            np.exp(transition_scores - log_z[:, None, None]).sum(axis=(0, 1)),
        )


def fit_semi_crf(
    examples: Sequence[Example],
    n_features: int,
    n_labels: int,
    n_passes: int = 3,
    batch_size: int = 32,
    learning_rate: float = 0.5,
) -> SemiCrf:
    """Fit a semi-CRF by maximising the conditional likelihood of the examples with AdaGrad."""
    model = SemiCrf(
        np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels, n_labels))
    )
    squared_grads = SemiCrf(
        np.ones(model.weights.shape), np.ones(model.transitions.shape)
    )
    examples = [
        example for example in examples if len(example.segments.starts)
    ] * n_passes
    for batch_start in range(0, len(examples), batch_size):
        batch = examples[batch_start : batch_start + batch_size]
        starts, ends, features = map(
            np.concatenate, zip(*(example.segments for example in batch))
        )
        sizes = np.array([len(example.segments.starts) for example in batch])
        score_grad, transition_grad = model.expectations(
            sizes_to_parent_indices(sizes), starts, ends, model.scores(features)
        )
        for offset, example in zip(sizes_to_offsets(sizes), batch):
            for candidate, label in example.truth:
                score_grad[offset + candidate, label] -= 1
            for (segment, label), (next_segment, next_label) in pairwise(example.truth):
                transition_grad[label, next_label] -= (
                    ends[offset + segment] == starts[offset + next_segment]
                )

        has_gradient = np.abs(score_grad).max(axis=1) > 1e-5
        feature_ids, inverse = np.unique(features[has_gradient], return_inverse=True)
        weight_grad = np.zeros((len(feature_ids), n_labels))
        for label in range(n_labels):
            occurrence_grad = np.repeat(
                score_grad[has_gradient, label], features.shape[1]
            )
            weight_grad[:, label] = np.bincount(
                inverse.ravel(), occurrence_grad, len(feature_ids)
            )
        squared_grads.weights[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            learning_rate * weight_grad / np.sqrt(squared_grads.weights[feature_ids])
        )
        squared_grads.transitions[:] += transition_grad**2
        model.transitions[:] -= (
            learning_rate * transition_grad / np.sqrt(squared_grads.transitions)
        )
    return model


def _forward(
    sequence_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward algorithm in log space, summing over the labellings of each prefix.

    The first two results are indexed by (position, sequence, label): the prefix score for a segment
    with that label starting at that position, and the score of labellings whose last segment has
    that label and ends there. The third is the log partition function of each sequence.
    """
    shape = (length + 1, sequence_ids.max() + 1, len(transitions))
    alpha_start = np.zeros(shape)
    alpha_end = np.full(shape, -np.inf)
    log_z = np.zeros(shape[1])
    order = np.argsort(ends, kind="stable")
    bounds = np.searchsorted(ends[order], np.arange(1, length + 2))
    transition_factors = np.exp(transitions)
    for position, (low, high) in enumerate(pairwise(bounds), start=1):
        ending_segments = order[low:high]
        ending_sequence_ids = sequence_ids[ending_segments]
        path_scores = (
            alpha_start[starts[ending_segments], ending_sequence_ids]
            + scores[ending_segments]
        )
        log_scale = log_z.copy()
        np.maximum.at(log_scale, ending_sequence_ids, path_scores.max(axis=1))
        sums = np.zeros(shape[1:])
        np.add.at(
            sums,
            ending_sequence_ids,
            np.exp(path_scores - log_scale[ending_sequence_ids, None]),
        )
        outside = np.exp(log_z - log_scale)
        with np.errstate(divide="ignore"):
            alpha_end[position] = np.log(sums) + log_scale[:, None]
        alpha_start[position] = (
            np.log(outside[:, None] + sums @ transition_factors) + log_scale[:, None]
        )
        log_z = np.log(outside + sums.sum(axis=1)) + log_scale
    return alpha_start, alpha_end, log_z
