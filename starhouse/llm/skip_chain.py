"""Skip-chain conditional random field (CRF), following Sutton and McCallum (2004).

In addition to the linear chain between adjacent tokens, skip edges connect distant mentions of the
same word. This creates cycles, so both training and inference use loopy belief propagation.

Edges use a Potts potential: one learned weight rewards agreement, whatever the label. A mention with
no features therefore follows the other mentions and adds no evidence, however often it is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHAIN, SKIP = 0, 1
NO_FEATURE = -1
NUM_SWEEPS = 6


@dataclass(frozen=True)
class TokenGraph:
    """A graph with one row of feature indices per token and typed edges between tokens."""

    features: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class SkipChain:
    """CRF log potentials: ``unary`` per feature and label, and ``agreement`` per edge type."""

    unary: np.ndarray
    agreement: np.ndarray

    def marginals(
        self, graph: TokenGraph, num_sweeps: int = NUM_SWEEPS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's label probabilities and the probability that each edge's endpoints agree.

        Each sweep updates all messages synchronously. The number of sweeps is fixed so that a
        document's result does not depend on the other documents in its batch.
        """
        weights = np.vstack([self.unary, np.zeros_like(self.unary[:1])])
        unary_scores = weights[graph.features].sum(axis=1)
        num_edges = len(graph.kinds)
        senders = np.concatenate([graph.sources, graph.targets])
        receivers = np.roll(senders, num_edges)
        coupling = np.expm1(self.agreement)[graph.kinds]
        messages, beliefs = (
            np.zeros((2 * num_edges, unary_scores.shape[1])),
            unary_scores,
        )

        def compute_cavity_probs() -> np.ndarray:
            return _softmax(beliefs[senders] - np.roll(messages, num_edges, axis=0))

        for _ in range(num_sweeps):
            messages = np.log1p(np.tile(coupling, 2)[:, None] * compute_cavity_probs())
            incoming = [
                np.bincount(receivers, label_messages, len(unary_scores))
                for label_messages in messages.T
            ]
            beliefs = unary_scores + np.column_stack(incoming)
        cavity_probs = compute_cavity_probs()
        match_probs = (cavity_probs[:num_edges] * cavity_probs[num_edges:]).sum(axis=1)
        return _softmax(beliefs), match_probs * (1 + coupling) / (
            1 + match_probs * coupling
        )


def fit_skip_chain(
    graph: TokenGraph,
    labels: np.ndarray,
    num_features: int,
    num_labels: int,
    num_steps: int = 120,
    l2_penalty: float = 0.05,
) -> SkipChain:
    """Maximise the L2-regularised log-likelihood of ``labels`` with RMSProp.

    The log-likelihood gradient is the observed counts minus the expected counts.
    """
    model = SkipChain(np.zeros((num_features, num_labels)), np.zeros(2))
    one_hot_labels = np.eye(num_labels)[labels]
    labels_agree = labels[graph.sources] == labels[graph.targets]
    feature_matrix = np.eye(num_features + 1, num_features)[graph.features].sum(axis=1)
    accumulators = [
        np.zeros_like(weights) for weights in (model.unary, model.agreement)
    ]
    for step in range(num_steps):
        token_probs, edge_probs = model.marginals(graph)
        residuals = feature_matrix.T @ (one_hot_labels - token_probs), np.bincount(
            graph.kinds, labels_agree - edge_probs, 2
        )
        for weights, residual, squared_grads in zip(
            (model.unary, model.agreement), residuals, accumulators
        ):
            gradient = residual - l2_penalty * weights
            squared_grads[:] = 0.9 * squared_grads + gradient**2
            weights += (1 - step / num_steps) * gradient / np.sqrt(squared_grads + 1e-8)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
