"""A skip-chain conditional random field, using loopy belief propagation for training and inference.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). In addition to the linear chain, skip edges connect distant mentions of the same
word. All skip edges share one potential, so evidence at one mention propagates to the others.

Arrays have one row per label and one column per token or edge. Label 0 means "no entity".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A token's features come from a context window of `WINDOW_RADIUS` tokens on either side.
WINDOW_RADIUS = 3
INFERENCE_ITERATIONS = 8

_WINDOW_OFFSETS = range(-WINDOW_RADIUS, WINDOW_RADIUS + 1)
_TRAINING_ITERATIONS = 4
_LEARNING_RATE, _MEMORY = 0.3, 0.8


@dataclass(frozen=True)
class Graph:
    """Concatenated document tokens, with `WINDOW_RADIUS` boundary tokens around each document.

    `features` has one row of feature ids per attribute. Skip edge e connects tokens `earlier[e]`
    and `later[e]`, and neither array contains duplicates.
    """

    features: np.ndarray
    boundary: np.ndarray
    earlier: np.ndarray
    later: np.ndarray

    def context(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (window position, per-token feature ids) for each position and attribute."""
        for position, offset in enumerate(_WINDOW_OFFSETS):
            for attribute in self.features:
                yield position, np.roll(attribute, -offset)


@dataclass(frozen=True)
class Beliefs:
    """Token label marginals, and each edge's endpoint beliefs excluding that edge's own message."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


def _normalise(values: np.ndarray) -> np.ndarray:
    return np.divide(values, values.sum(axis=0), out=values)


@dataclass(frozen=True)
class SkipChain:
    """Log potentials: emissions by (window position, feature, label) and edges by label pair."""

    emission: np.ndarray
    transition: np.ndarray
    skip: np.ndarray

    def infer(self, graph: Graph, iterations: int = INFERENCE_ITERATIONS) -> Beliefs:
        """Run `iterations` rounds of sum-product message passing over all edges in parallel."""
        scores = np.zeros((len(graph.boundary), len(self.skip)), np.float32)
        for position, features in graph.context():
            scores += self.emission[position].take(features, axis=0)
        scores = np.ascontiguousarray(scores.T)
        # Clamp boundary tokens to label 0 so that no evidence propagates between documents.
        scores[1:, graph.boundary] = -np.inf
        local = np.exp(scores - scores.max(axis=0), out=scores)
        transition = np.exp(self.transition)
        skip = np.exp(self.skip)
        earlier, later = graph.earlier, graph.later

        forward = np.ones_like(local)
        backward = np.ones_like(local)
        to_earlier = to_later = np.ones((len(skip), len(earlier)), np.float32)
        for _ in range(iterations):
            left_beliefs = (local * forward)[:, :-1]
            right_beliefs = (local * backward)[:, 1:]
            forward[:, 1:] = _normalise(transition.T @ left_beliefs)
            backward[:, :-1] = _normalise(transition @ right_beliefs)
            earlier_beliefs, later_beliefs = (
                local.take(nodes, 1)
                * forward.take(nodes, 1)
                * backward.take(nodes, 1)
                / incoming
                for nodes, incoming in ((earlier, to_earlier), (later, to_later))
            )
            new_to_earlier = _normalise(skip @ later_beliefs)
            new_to_later = _normalise(skip.T @ earlier_beliefs)
            local[:, earlier] *= new_to_earlier / to_earlier
            local[:, later] *= new_to_later / to_later
            to_earlier, to_later = new_to_earlier, new_to_later
        marginals = _normalise(local * forward * backward)
        return Beliefs(
            marginals, (left_beliefs, right_beliefs), (earlier_beliefs, later_beliefs)
        )


def train(
    graph: Graph,
    labels: np.ndarray,
    num_features: int,
    num_labels: int,
    steps: int,
    l2_penalty: float,
) -> SkipChain:
    """Maximise the log-likelihood minus `l2_penalty` / 2 times the squared weights, using Adam."""
    model = SkipChain(
        np.zeros((len(_WINDOW_OFFSETS), num_features, num_labels), np.float32),
        *np.zeros((2, num_labels, num_labels), np.float32),
    )
    weights = (model.emission, model.transition, model.skip)
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    one_hot = np.eye(num_labels, dtype=np.float32)[:, labels]
    transition_counts = one_hot[:, :-1] @ one_hot[:, 1:].T
    skip_counts = one_hot[:, graph.earlier] @ one_hot[:, graph.later].T
    for step in range(1, steps + 1):
        beliefs = model.infer(graph, _TRAINING_ITERATIONS)
        residuals = (one_hot - beliefs.tokens).astype(float)
        emission_gradient = np.zeros_like(model.emission)
        for position, features in graph.context():
            label_gradients = [
                np.bincount(features, row, num_features) for row in residuals
            ]
            emission_gradient[position] += np.stack(label_gradients, axis=1)
        gradients = (
            emission_gradient,
            transition_counts
            - _expected_pair_counts(model.transition, *beliefs.chain_ends),
            skip_counts - _expected_pair_counts(model.skip, *beliefs.skip_ends),
        )
        step_size = (
            _LEARNING_RATE * (1 - step / (steps + 1)) / np.sqrt(1 - _MEMORY**step)
        )
        for weight, (first_moment, second_moment), gradient in zip(
            weights, moments, gradients
        ):
            gradient -= l2_penalty * weight
            first_moment += (1 - _MEMORY) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
            weight += step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
    return model


def _expected_pair_counts(
    weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the expected count of each label pair, given the edges' endpoint beliefs."""
    potential = np.exp(weights)
    return potential * (left / (left * (potential @ right)).sum(axis=0) @ right.T)
