"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels and named features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

Chain = Sequence[Sequence[str]]

_FIRST_STEP = 0.5


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores a label sequence as its transition weights plus the feature weights at true positions."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the best label sequence by Viterbi decoding. Unknown features have zero weight; ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        false_score = 0.0
        true_score = -np.inf
        backpointers = []
        for features in chain:
            backpointers.append(
                (
                    true_score + true_to_false > false_score + false_to_false,
                    true_score + true_to_true > false_score + false_to_true,
                )
            )
            emission = sum(map(self.weights.get, features, repeat(0.0)))
            false_score, true_score = (
                max(false_score + false_to_false, true_score + true_to_false),
                max(false_score + false_to_true, true_score + true_to_true) + emission,
            )
        labels, label = [], true_score > false_score
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    penalty: float = 0.3,
    n_steps: int = 150,
) -> ChainModel:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood with RMSProp. The start state is false."""
    lengths = np.array([len(chain) for chain in chains], int)
    valid_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    targets = np.zeros(valid_mask.shape, int)
    targets[valid_mask] = [label for chain_labels in labels for label in chain_labels]
    prev_targets = np.pad(targets, ((0, 0), (1, 0)))[:, :-1]
    observed_transitions = np.bincount(
        (2 * prev_targets + targets)[valid_mask], minlength=4
    )

    feature_index: dict[str, int] = {}
    position_features = [features for chain in chains for features in chain]
    feature_ids = np.array(
        [
            feature_index.setdefault(name, len(feature_index))
            for features in position_features
            for name in features
        ],
        int,
    )
    flat_positions = np.repeat(
        np.flatnonzero(valid_mask), [len(features) for features in position_features]
    )

    parameters = np.zeros(len(feature_index) + 4)
    squared_grad_sum = np.full(len(feature_index) + 4, 1e-8)
    for learning_rate in np.linspace(_FIRST_STEP, 0, n_steps, endpoint=False):
        emissions = np.bincount(
            flat_positions, parameters[feature_ids], targets.size
        ).reshape(targets.shape)
        marginals = pair_marginals(emissions, parameters[-4:].reshape(2, 2), valid_mask)
        residuals = (targets - marginals[..., 0, 1] - marginals[..., 1, 1]).ravel()
        gradient = np.concatenate(
            [
                np.bincount(feature_ids, residuals[flat_positions], len(feature_index)),
                observed_transitions - marginals.sum(axis=(0, 1)).ravel(),
            ]
        )
        gradient -= penalty * parameters
        squared_grad_sum = 0.9 * squared_grad_sum + gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return ChainModel(
        dict(zip(feature_index, parameters.tolist())),
        parameters[-4:].reshape(2, 2).tolist(),
    )


def pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Compute (previous, current) label probabilities at each position by forward-backward on padded chains."""
    n_chains, length = emissions.shape
    potentials = (
        np.exp(transitions)
        * np.exp(np.stack([-emissions, emissions], axis=-1) / 2)[:, :, None, :]
    )
    potentials[~valid_mask] = np.eye(2)
    alpha = np.zeros((n_chains, length, 2))
    beta = np.ones((n_chains, length, 2))
    alpha[:, :1, 0] = 1
    for t in range(1, length):
        forward = np.einsum("ci,cij->cj", alpha[:, t - 1], potentials[:, t - 1])
        backward = np.einsum("cij,cj->ci", potentials[:, -t], beta[:, -t])
        alpha[:, t] = forward / forward.sum(axis=1, keepdims=True)
        beta[:, -t - 1] = backward / backward.sum(axis=1, keepdims=True)
    pair_scores = alpha[..., None] * potentials * beta[:, :, None, :]
    return pair_scores * (valid_mask / pair_scores.sum(axis=(2, 3)))[..., None, None]
