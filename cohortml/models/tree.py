"""Shallow decision trees with exact Gini splits, grown level by level for many fits at once."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from cohortml.models.thresholds import (
    SplitCandidate,
    Node,
    select_best_candidate,
    find_split_candidates,
)
from cohortml.models.training import FitSpec, TrainingSet

# Maximum tree depth, measured in splits from the root to a leaf.
DEPTH = 2


@dataclass(frozen=True)
class Tree:
    """A decision tree with heap-style node IDs: the root is 1, and n has children 2n and 2n + 1.

    ``rules`` maps each internal node to its feature and threshold. Values at or below the
    threshold go to the left child, 2n.
    """

    SCHEMA: ClassVar[str] = (
        "node int, feature string, threshold double, "
        "patients bigint, positives bigint, prediction int"
    )
    features: tuple[str, ...]
    depth: int
    nodes: dict[int, Node]
    rules: dict[int, tuple[str, float]] = field(default_factory=dict)

    def rows(self) -> list[tuple]:
        return [
            (
                node_id,
                *self.rules.get(node_id, (None, None)),
                node.rows,
                node.positives,
                _majority_label(node),
            )
            for node_id, node in sorted(self.nodes.items())
        ]

    def parameters(self, columns: Sequence[str]) -> list[float]:
        """Flatten the tree to a feature index (-1 if none), threshold and label per node ID."""
        node_params = [[-1.0, 0.0, 0.0] for _ in range(2 ** (self.depth + 1))]
        for node_id, node in self.nodes.items():
            node_params[node_id][2] = float(_majority_label(node))
        for node_id, (name, threshold) in self.rules.items():
            node_params[node_id][:2] = float(columns.index(name)), threshold
        return [value for params in node_params for value in params]

    def outputs(
        self, columns: Sequence[str], parameters: Sequence[str]
    ) -> dict[str, str]:
        feature_indices, thresholds, labels = (
            parameters[offset::3] for offset in range(3)
        )
        when_clauses = " ".join(
            f"when {idx}D then double(`{name}`)" for idx, name in enumerate(columns)
        )

        def build_case_expr(node_id: int, leaf_values: Sequence) -> str:
            if node_id >= 2**self.depth:
                return str(leaf_values[node_id])
            feature_expr = f"case {feature_indices[node_id]} {when_clauses} else 0D end"
            return (
                f"case when {feature_indices[node_id]} < 0D then {leaf_values[node_id]}"
                f" when {feature_expr} <= {thresholds[node_id]} then {build_case_expr(2 * node_id, leaf_values)}"
                f" else {build_case_expr(2 * node_id + 1, leaf_values)} end"
            )

        return {
            "leaf": build_case_expr(1, range(len(labels))),
            "prediction": f"int({build_case_expr(1, labels)} > 0D)",
        }


def fit_trees(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    depth: int = DEPTH,
    tolerance: float = 0.0,
) -> list[Tree]:
    """Fit one tree per spec in ``fits``, sharing the split search across identical nodes.

    An impure node is split at the midpoint with the lowest weighted Gini impurity, even if the
    gain is zero. ``tolerance`` allows that much extra impurity in exchange for fewer passes.
    """
    training.prepare()
    trees = [Tree(fit.features, depth, {1: _make_root(training, fit)}) for fit in fits]
    for level in range(depth):
        frontier = [
            (tree, node_id, tuple(map(training.features.index, tree.features)))
            for tree in trees
            for node_id, node in tree.nodes.items()
            if node_id >= 2**level and 0 < node.positives < node.rows
        ]
        subsets = defaultdict(set)
        for tree, node_id, subset in frontier:
            subsets[tree.nodes[node_id]].add(subset)
        candidates = find_split_candidates(training, subsets, tolerance)
        for tree, node_id, subset in frontier:
            if best := select_best_candidate(
                map(candidates[tree.nodes[node_id]].get, subset)
            ):
                tree.rules[node_id] = (training.features[best.feature], best.threshold)
                left, right = _split_node(tree.nodes[node_id], best)
                tree.nodes.update({2 * node_id: left, 2 * node_id + 1: right})
    return trees


def _make_root(training: TrainingSet, fit: FitSpec) -> Node:
    negatives, positives = training.class_sizes(fit.split)
    return Node(fit.split, (), negatives + positives, positives)


def _split_node(node: Node, candidate: SplitCandidate) -> tuple[Node, Node]:
    left_tests, right_tests = (
        (*node.tests, (candidate.feature, candidate.threshold, is_above))
        for is_above in (False, True)
    )
    return (
        Node(node.split, left_tests, candidate.rows, candidate.positives),
        Node(
            node.split,
            right_tests,
            node.rows - candidate.rows,
            node.positives - candidate.positives,
        ),
    )


def _majority_label(node: Node) -> int:
    return int(2 * node.positives > node.rows)
