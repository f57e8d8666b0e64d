"""A skip-chain conditional random field (Sutton and McCallum).

In addition to the edges between adjacent tokens, skip edges link distant mentions of the same word.
This creates cycles, so both training and inference compute marginals by loopy belief propagation.
Arrays used for arithmetic have one row per label. Arrays used for random access by token, edge or
feature have one column per label instead, so that a single lookup fetches all labels.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hourmill.llm.descent import minimise_with_adam

N_FEATURES = 2**18

# Rarer features get no weight, because they would overfit to individual examples.
_MIN_FEATURE_COUNT = 8

_N_SWEEPS = 10
_DAMPING = 0.25
_TOLERANCE = 1e-4

# Initializing beliefs takes many passes, so process tokens in chunks that fit in the CPU cache.
_CHUNK = 2**14


class GroupFeatures(NamedTuple):
    """Features shared by groups of tokens (one column per group) and each token's group index."""

    features: np.ndarray
    of_token: np.ndarray


class Graph(NamedTuple):
    """A token graph: one row of ``features`` per template, plus chain and skip edge endpoints.

    A token has at most one outgoing and one incoming edge of each type. It inherits its group's
    features in addition to its own.
    """

    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]
    groups: GroupFeatures | None = None

    def ungrouped(self) -> "Graph":
        """Return an equivalent graph with group features expanded to every token."""
        if self.groups is None:
            return self
        group_features = self.groups.features.take(self.groups.of_token, axis=1)
        return Graph(np.vstack([group_features, self.features]), self.edges)


class SkipChainField(NamedTuple):
    """Log-potentials for each label and feature, and for each edge type and label pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of every label for every token."""
        return self._propagate(graph)[0]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, Iterator[list[np.ndarray]]]:
        """Return the marginals and the cavity distributions at both endpoints of each edge.

        A cavity distribution is a token's belief excluding the message from that edge. Initial
        messages assume that the sender has the background label, as most tokens do. Once a sender's
        belief deviates from that for any reason, its message is recomputed in every sweep. Only
        active tokens can deviate: those that start out uncertain or have received a new message.
        """
        endpoints = sum(graph.edges, ())
        directed_weights = [
            matrix for weights in self.transitions for matrix in (weights, weights.T)
        ]
        background_messages = [weights[:, 0] for weights in directed_weights]
        incoming = [
            np.tile(message, (len(nodes), 1))
            for message, nodes in zip(background_messages, endpoints)
        ]
        active_edges = [np.zeros(len(nodes), bool) for nodes in endpoints]
        edge_by_token = np.full((len(endpoints), graph.features.shape[1]), -1, np.int32)
        for edges, nodes in zip(edge_by_token, endpoints):
            edges[nodes] = np.arange(len(nodes))
        beliefs, marginals, active_tokens = self._first_beliefs(
            graph, background_messages, edge_by_token >= 0
        )

        def compute_cavity(side: int, edges: np.ndarray | None = None) -> np.ndarray:
            if edges is None:
                return _softmax(
                    (beliefs.take(endpoints[side], axis=0) - incoming[side]).T
                )
            edge_messages = incoming[side].take(edges, axis=0)
            return _softmax(
                (beliefs.take(endpoints[side][edges], axis=0) - edge_messages).T
            )

        for _ in range(_N_SWEEPS):
            for side, nodes in enumerate(endpoints):
                pending = edge_by_token[side ^ 1].compress(active_tokens)
                pending = np.sort(pending[pending >= 0], kind="stable").astype(np.intp)
                sender_probs = compute_cavity(side ^ 1, pending)
                to_update = np.flatnonzero(
                    active_edges[side][pending] | (sender_probs[0] < 1 - _TOLERANCE)
                )
                pending = pending[to_update]
                sender_probs = sender_probs.take(to_update, axis=1)
                messages = np.log(np.exp(directed_weights[side]) @ sender_probs)
                tokens = nodes[pending]
                previous = incoming[side].take(pending, axis=0)
                delta = (1 - _DAMPING) * (np.column_stack(messages) - previous)
                incoming[side][pending] = previous + delta
                beliefs[tokens] = beliefs.take(tokens, axis=0) + delta
                active_edges[side][pending] = active_tokens[tokens] = True
        marginals[:, active_tokens] = _softmax(
            beliefs.compress(active_tokens, axis=0).T
        )
        cavities = (
            [compute_cavity(side), compute_cavity(side + 1)]
            for side in range(0, len(endpoints), 2)
        )
        return marginals, cavities

    def _first_beliefs(
        self, graph: Graph, messages: list[np.ndarray], receiver_masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Initialize beliefs and marginals, applying each message to its row of ``receiver_masks``.

        The third array flags the tokens that might send a non-background message.
        """
        feature_weights = np.ascontiguousarray(self.emissions.T)
        n_tokens = graph.features.shape[1]
        lookups = [(feature_weights, features) for features in graph.features]
        if graph.groups is not None:
            group_scores = sum(
                feature_weights.take(features, axis=0)
                for features in graph.groups.features
            )
            lookups.insert(0, (group_scores, graph.groups.of_token))
        beliefs = np.empty((n_tokens, len(self.emissions)), feature_weights.dtype)
        marginals = np.empty_like(beliefs.T, order="C")
        active_tokens = np.zeros(n_tokens, bool)
        for offset in range(0, n_tokens, _CHUNK):
            chunk = slice(offset, offset + _CHUNK)
            scores = sum(
                table.take(keys[chunk], axis=0) for table, keys in lookups
            ).T.copy()
            for message, is_receiver in zip(messages, receiver_masks[:, chunk]):
                scores += np.outer(message, np.float32(is_receiver))
            beliefs[chunk], marginals[:, chunk] = np.column_stack(scores), _softmax(
                scores
            )
            for message, is_receiver in zip(messages, receiver_masks[:, chunk]):
                active_tokens[chunk] |= is_receiver & ~_surely_ordinary(
                    marginals[:, chunk], message
                )
        return beliefs, marginals, active_tokens

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        n_steps: int = 50,
        l2_penalty: float = 1.0,
    ) -> "SkipChainField":
        """Maximise the likelihood of the labels under a Gaussian prior on the weights.

        Label 0 is the background label. Skip-edge weights are capped at the weight of a background
        pair; otherwise repetition alone could reinforce a word into a non-background label.
        """
        graph = graph.ungrouped()
        feature_ids, features, counts = np.unique(
            graph.features, return_inverse=True, return_counts=True
        )
        is_frequent = counts >= _MIN_FEATURE_COUNT
        # Frequent features are indexed from 1. All others share index 0, whose weights stay zero.
        features, n_features = (np.cumsum(is_frequent) * is_frequent)[
            features
        ], is_frequent.sum() + 1
        graph = graph._replace(features=features.reshape(graph.features.shape))
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        observed = [
            one_hot[:, starts] @ one_hot[:, ends].T for starts, ends in graph.edges
        ]

        def unpack_weights(weights: np.ndarray) -> "SkipChainField":
            emissions, transitions = np.split(
                np.float32(weights), [n_labels * n_features]
            )
            return cls(
                emissions.reshape(n_labels, -1),
                transitions.reshape(-1, n_labels, n_labels),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            model = unpack_weights(weights)
            marginals, cavities = model._propagate(graph)
            gradients = [
                np.bincount(
                    features.ravel(), np.tile(residual, len(graph.features)), n_features
                )
                for residual in np.float64(marginals - one_hot)
            ]
            for pair_counts, (left, right), weight in zip(
                observed, cavities, model.transitions
            ):
                normalizers = (left * (np.exp(weight) @ right)).sum(axis=0)
                expected = np.exp(weight) * (left / normalizers @ right.T)
                gradients.append((expected - pair_counts).ravel())
            return np.concatenate(gradients) + l2_penalty * weights

        def apply_constraints(weights: np.ndarray) -> None:
            weights[: n_labels * n_features : n_features] = 0
            skip_weights = weights[-n_labels * n_labels :]
            skip_weights[reaches_cap] = skip_weights[
                reaches_cap := skip_weights >= skip_weights[0]
            ].mean()
            np.minimum(skip_weights, skip_weights[0], out=skip_weights)

        n_weights = n_labels * (n_features + len(graph.edges) * n_labels)
        fitted = unpack_weights(
            minimise_with_adam(
                compute_gradient, n_weights, n_steps, 0.3, apply_constraints
            )
        )
        emissions = np.zeros((n_labels, N_FEATURES), np.float32, order="F")
        emissions[:, feature_ids[is_frequent]] = fitted.emissions[:, 1:]
        return cls(emissions, fitted.transitions)


def _surely_ordinary(marginals: np.ndarray, message: np.ndarray) -> np.ndarray:
    """Check whether each token is still confidently background without an incoming message.

    Half of the tolerance is reserved for rounding error, so that no deviating sender is missed.
    """
    return np.exp(message[0] - message[1:]) @ marginals[1:] <= marginals[0] * (
        _TOLERANCE / 2
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    probs = scores.copy(order="C")
    probs -= probs.max(axis=0)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=0)
    return probs
