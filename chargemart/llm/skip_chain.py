"""A skip-chain conditional random field (CRF) with loopy belief propagation.

Based on Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction" (2004). Edges between adjacent tokens use a label transition matrix.
Distant mentions of the same word are connected by skip edges that reward matching labels, with a
learned weight for each edge type. The graph has cycles, so both the marginals and the training
gradients derived from them are approximate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 17
SWEEPS = 5
# Minimum margin by which an uncued token's unary scores favour the background label (label 0).
ORDINARY_LEAD = 2.0


@dataclass(frozen=True)
class TokenGraph:
    """Nodes and edges for a batch of documents. Edges never cross document boundaries.

    ``features`` has a row per template and a column per node. ``shares`` weights each node's unary
    scores. Label 0 is the background label, and an uncued node can only get another label through
    its edges. Each entry of ``edges`` has two rows of node indices. The first entry holds the
    chain edges, followed by one entry per skip edge type.
    """

    features: np.ndarray
    shares: np.ndarray
    is_cued: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with log-potentials per (label, hashed feature), transition and skip edge type."""

    weights: np.ndarray
    transitions: np.ndarray
    agreements: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the probability of each label (rows) at each node (columns)."""
        beliefs, _ = self._propagate(graph)
        return _softmax(beliefs)

    def gradients(self, graph: TokenGraph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient (observed minus expected counts) of each parameter array."""
        beliefs, messages = self._propagate(graph)
        observed = np.eye(len(self.weights), dtype=beliefs.dtype)[:, labels]
        errors = (observed - _softmax(beliefs)) * graph.shares
        features = graph.features.ravel()
        n_templates = len(graph.features)
        weight_grads = [
            np.bincount(features, np.tile(error, n_templates), 2**FEATURE_BITS)
            for error in errors
        ]
        pairwise_grads = []
        for edges, potential, incoming in zip(graph.edges, self._tables(), messages):
            src_probs, dst_probs = (
                _softmax(beliefs[:, nodes] - message)
                for nodes, message in zip(edges, incoming)
            )
            expected = potential * (
                (src_probs / (src_probs * (potential @ dst_probs)).sum(axis=0))
                @ dst_probs.T
            )
            pairwise_grads.append(
                observed[:, edges[0]] @ observed[:, edges[1]].T - expected
            )
        return [
            np.array(weight_grads),
            pairwise_grads[0],
            np.array([*map(np.trace, pairwise_grads[1:])]),
        ]

    def _tables(self) -> list[np.ndarray]:
        identity = np.eye(len(self.weights), dtype=self.weights.dtype)
        return [
            np.exp(self.transitions),
            *(np.exp(identity * weight) for weight in self.agreements),
        ]

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run log-space sum-product and return the beliefs and messages to each edge endpoint."""
        beliefs = sum(self.weights.take(row, axis=1) for row in graph.features)
        np.minimum(
            beliefs[1:],
            beliefs[0] - ORDINARY_LEAD,
            out=beliefs[1:],
            where=~graph.is_cued,
        )
        beliefs *= graph.shares
        messages = [
            np.zeros((2, len(beliefs), edges.shape[1]), beliefs.dtype)
            for edges in graph.edges
        ]
        potentials = self._tables()
        for _ in range(SWEEPS):
            for edges, potential, incoming in zip(graph.edges, potentials, messages):
                for sender, receiver, directed_potential in (
                    (0, 1, potential.T),
                    (1, 0, potential),
                ):
                    sender_probs = _softmax(
                        beliefs.take(edges[sender], axis=1) - incoming[sender]
                    )
                    message = np.log(directed_potential @ sender_probs)
                    for belief, delta in zip(beliefs, message - incoming[receiver]):
                        np.add.at(belief, edges[receiver], delta)
                    incoming[receiver] = message
        return beliefs, messages


def fit_crf(
    graph: TokenGraph,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 60,
    learning_rate: float = 0.8,
    l2_penalty: float = 0.1,
) -> SkipChainCrf:
    """Maximise the L2-regularised likelihood using adaptive steps and a decaying learning rate."""
    shapes = [(n_labels, 2**FEATURE_BITS), (n_labels, n_labels), len(graph.edges) - 1]
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    squared_grad_sums = [np.ones(shape) for shape in shapes]
    for step_size in np.linspace(learning_rate, 0, steps, endpoint=False):
        gradients = SkipChainCrf(*parameters).gradients(graph, labels)
        for parameter, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            gradient = gradient - l2_penalty * parameter
            # Decay the accumulator so large early gradients do not stall frequent features.
            squared_grad_sum *= 0.8
            squared_grad_sum += gradient**2
            parameter += step_size * gradient / np.sqrt(squared_grad_sum + 1)
        # Clip so that edges only propagate evidence: no transition scores higher than
        # background-to-background, and skip edge weights are non-negative.
        _, transitions, agreements = parameters
        np.minimum(transitions, transitions[0, 0], out=transitions)
        np.maximum(agreements, 0, out=agreements)
    return SkipChainCrf(*parameters)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
