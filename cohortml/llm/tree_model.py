"""A tree-structured graphical model with exact inference. Nodes are content (1) or not (0).

The pairwise potential between a parent in state ``p`` and its child in state ``c`` is

    sigmoid((2c - 1) * transition[p]) * exp(c * share * evidence)

where ``transition[0]``, ``transition[1]`` and ``evidence`` are sums of the child's feature weights,
and ``share`` is the child's fraction of the page text. The first factor propagates a container's
state to its children. The second propagates evidence from the children to their container, weighted
by text share so that the number of children alone has no effect.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as flat arrays. Roots have parent -1, which is treated as content."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.array(values, np.int64)
        for nodes in self.levels[:0:-1]:
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = np.array(values, np.int64)
        for nodes in self.levels[1:]:
            sums[nodes] += sums[self.parents[nodes]]
        return sums

    def pair_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute pairwise marginals by sum-product, indexed [node, parent state, node state]."""
        child_messages = np.zeros((len(self.parents) + 1, 2))
        conditionals = np.empty_like(log_potentials)
        for nodes in reversed(self.levels):
            log_joint = log_potentials[nodes] + child_messages[nodes, None, :]
            messages = np.logaddexp(log_joint[..., 0], log_joint[..., 1])
            conditionals[nodes] = np.exp(log_joint - messages[..., None])
            for state in (0, 1):
                np.add.at(
                    child_messages[:, state], self.parents[nodes], messages[:, state]
                )
        beliefs = np.tile([0.0, 1.0], (len(self.parents) + 1, 1))
        pairwise = np.empty_like(log_potentials)
        for nodes in self.levels:
            pairwise[nodes] = joint = (
                beliefs[self.parents[nodes], :, None] * conditionals[nodes]
            )
            beliefs[nodes] = joint[:, 0] + joint[:, 1]
        return pairwise


@dataclass(frozen=True)
class TreeModel:
    """Three weights for each feature code seen in training. Unseen codes have zero weight."""

    codes: np.ndarray
    weights: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        """Return each node's content probability. ``features`` has one row of codes per node."""
        weight_table = np.zeros(
            (3, max(features.max(initial=0), self.codes.max(initial=0)) + 1)
        )
        weight_table[:, self.codes] = self.weights
        pairwise = forest.pair_marginals(
            _log_potentials(_compute_scores(weight_table, features), shares)
        )
        return pairwise[:, 0, 1] + pairwise[:, 1, 1]


def fit_tree_model(
    forest: Forest,
    features: np.ndarray,
    shares: np.ndarray,
    labels: np.ndarray,
    penalty: float = 0.3,
    steps: int = 80,
) -> TreeModel:
    """Maximise the L2-regularized log-likelihood of ``labels`` using AdaGrad with momentum."""
    # Many nodes have identical features, so compute scores and gradients once per distinct row.
    unique_rows, node_to_row = _deduplicate_rows(features)
    codes, code_indices = np.unique(unique_rows, return_inverse=True)
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), np.append(labels, 1)[forest.parents], labels] = 1
    weights, velocity, squared_grad_sum = (np.zeros((3, len(codes))) for _ in range(3))
    for _ in range(steps):
        scores = _compute_scores(weights, code_indices)[:, node_to_row]
        residuals = observed - forest.pair_marginals(_log_potentials(scores, shares))
        transition_probs = np.exp(_log_sigmoid(scores[:2].T))
        transition_grad = (
            residuals[..., 1] * (1 - transition_probs)
            - residuals[..., 0] * transition_probs
        )
        evidence_grad = (residuals[:, 0, 1] + residuals[:, 1, 1]) * shares
        gradient = -penalty * weights
        for weight_grad, node_grad in zip(
            gradient, [*transition_grad.T, evidence_grad]
        ):
            row_grad = np.repeat(
                np.bincount(node_to_row, node_grad), code_indices.shape[1]
            )
            weight_grad += np.bincount(code_indices.ravel(), row_grad)
        squared_grad_sum += gradient**2
        velocity = 0.9 * velocity + 0.3 * gradient / np.sqrt(squared_grad_sum + 1)
        weights += velocity
    return TreeModel(codes, weights)


def _deduplicate_rows(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_bytes = np.ascontiguousarray(features).view(
        f"V{features.shape[1] * features.itemsize}"
    )
    _, first_indices, node_to_row = np.unique(
        row_bytes.ravel(), return_index=True, return_inverse=True
    )
    return features[first_indices], node_to_row


def _compute_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.stack([weight_row[features].sum(axis=1) for weight_row in weights])


def _log_potentials(scores: np.ndarray, shares: np.ndarray) -> np.ndarray:
    transition = scores[:2].T
    log_p_content = _log_sigmoid(transition)
    return np.stack(
        [log_p_content - transition, log_p_content + (shares * scores[2])[:, None]],
        axis=2,
    )


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return np.minimum(values, 0) - np.log1p(np.exp(-np.abs(values)))
