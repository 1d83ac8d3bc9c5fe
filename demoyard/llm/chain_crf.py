"""A linear-chain conditional random field (CRF) with binary labels 0 and 1.

Sequences are processed in batches, stored in one flat array and delimited by `bounds`.
"""

from dataclasses import dataclass

import numpy as np

NUM_ITERATIONS = 200
LEARNING_RATE = 0.1
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class ChainCrf:
    """CRF scoring label 1 as `features @ weights` and transition i -> j as `transitions[i, j]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        return self.expectations(features, bounds)[0]

    def expectations(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute marginals and expected transition counts with the forward-backward algorithm."""
        odds = np.exp(np.clip(features @ self.weights, -30, 30))
        emissions = np.stack([np.ones(len(odds)), odds])
        transitions = np.exp(self.transitions)
        forward = _forward_messages(emissions, transitions, bounds)
        backward = _forward_messages(
            emissions[:, ::-1], transitions.T, bounds[-1] - bounds[::-1]
        )[:, ::-1]

        # Both messages include the item's emission, so divide it out once.
        beliefs = forward * backward / emissions
        positions = np.flatnonzero(~chain_starts(bounds))
        pairwise = (
            forward[:, None, positions - 1]
            * transitions[:, :, None]
            * backward[None, :, positions]
        )
        return beliefs[1] / beliefs.sum(axis=0), (
            pairwise / pairwise.sum(axis=(0, 1))
        ).sum(axis=2)


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam."""
    positions = np.flatnonzero(~chain_starts(bounds))
    observed_counts = np.bincount(
        2 * labels[positions - 1] + labels[positions], minlength=4
    )
    parameters, first_moment, second_moment = np.zeros((3, features.shape[1] + 4))
    crf = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
    for step in range(1, NUM_ITERATIONS + 1):
        marginals, expected_counts = crf.expectations(features, bounds)
        likelihood_grad = np.concatenate(
            [(labels - marginals) @ features, observed_counts - expected_counts.ravel()]
        )
        gradient = likelihood_grad / max(1, len(labels)) - L2_PENALTY * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        # The CRF's arrays are views of `parameters`, so this updates the model in place.
        parameters += LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return crf


def chain_starts(bounds: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first item of each sequence."""
    is_start = np.zeros(bounds[-1] + 1, bool)
    is_start[bounds] = True
    return is_start[:-1]


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute forward messages, up to a scale factor, as prefix products of 2 x 2 matrices.

    The scan doubles its stride each step, so the step count is logarithmic in sequence length.
    Each sequence's first matrix has identical rows, making it independent of earlier sequences.
    """
    products = (
        np.where(chain_starts(bounds), 1.0, transitions[:, :, None]) * emissions[None]
    )
    stride = 1
    max_length = np.diff(bounds).max(initial=0)
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0]
