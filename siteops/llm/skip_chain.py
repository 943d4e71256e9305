"""A skip-chain conditional random field (CRF), based on Sutton and McCallum (2004).

In addition to the linear chain between adjacent tokens, skip edges connect similar distant tokens.
All skip edges share one potential. The graph has cycles, so marginals are approximated with loopy
belief propagation, batched over many documents. The first axis of score arrays is the label.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from siteops.llm.adagrad import AdaGrad

FEATURE_BITS = 16

# A fixed schedule keeps a document's labels independent of the other documents in its batch.
_SWEEPS, _DAMPING = 8, 0.2


@dataclass(frozen=True)
class Graph:
    features: np.ndarray  # hashed feature indices, shape (n_templates, n_nodes)
    chain: np.ndarray  # the earlier and later node of each edge, shape (2, n_edges)
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF weights, stored as log potentials. Label 0 means no entity and is the default on ties."""

    emission: np.ndarray
    transition: np.ndarray
    agreement: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Graph, np.ndarray]], n_labels: int, steps: int
    ) -> "SkipChainCRF":
        """Maximize the likelihood of the labels with AdaGrad, using one batch per step."""
        shapes = (
            (n_labels, 1 << FEATURE_BITS),
            (n_labels, n_labels),
            (n_labels, n_labels),
        )
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        optimisers = [
            AdaGrad(weights, rate=0.5, damping=1) for weights in vars(model).values()
        ]
        for step in range(steps if batches else 0):
            gradients = model._gradients(*batches[step % len(batches)])
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.descend(
                    gradient.astype(np.float32), ridge=0.05 / len(batches)
                )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(graph)[0])

    def _edges(self, graph: Graph) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (graph.chain, np.exp(self.transition)),
            (graph.skips, np.exp(self.agreement)),
        ]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return node log beliefs and, for each edge type, the log messages to both endpoints."""
        unary_scores = sum(
            self.emission.take(features, axis=1) for features in graph.features
        )
        edges = self._edges(graph)
        messages = [
            np.zeros((len(unary_scores), *endpoints.shape), np.float32)
            for endpoints, _ in edges
        ]
        beliefs = unary_scores
        for _ in range(_SWEEPS):
            new_beliefs = unary_scores.copy()
            for (endpoints, potential), incoming in zip(edges, messages):
                cavity = _softmax(beliefs.take(endpoints, axis=1) - incoming)
                incoming *= _DAMPING
                incoming[:, 0] += (1 - _DAMPING) * np.log(potential @ cavity[:, 1])
                incoming[:, 1] += (1 - _DAMPING) * np.log(potential.T @ cavity[:, 0])
                for label_beliefs, label_messages in zip(new_beliefs, incoming):
                    np.add.at(label_beliefs, endpoints.ravel(), label_messages.ravel())
            beliefs = new_beliefs
        return beliefs, messages

    def _gradients(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed feature counts."""
        beliefs, messages = self._propagate(graph)
        errors = _softmax(beliefs)
        errors[labels, np.arange(len(labels))] -= 1
        features = graph.features.ravel()
        n_templates = len(graph.features)
        emission_grad = [
            np.bincount(features, np.tile(e, n_templates), 1 << FEATURE_BITS)
            for e in errors
        ]

        pairwise_grads = []
        for (endpoints, potential), incoming in zip(self._edges(graph), messages):
            cavity = _softmax(beliefs.take(endpoints, axis=1) - incoming)
            source, target = cavity[:, 0], cavity[:, 1]
            gradient = potential * (
                (source / (source * (potential @ target)).sum(0)) @ target.T
            )
            np.subtract.at(gradient, tuple(labels[endpoints]), 1)
            pairwise_grads.append(gradient)
        transition_grad, agreement_grad = pairwise_grads
        return [
            np.array(emission_grad),
            transition_grad,
            agreement_grad + agreement_grad.T,
        ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
