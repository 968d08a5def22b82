"""Find the best split for many tree nodes without a distributed sort or a shuffle of their rows.

Each pass computes class histograms over the value ranges that remain to be searched. Gini
impurity is concave, so the counts at a bin's edges bound the gain of any threshold inside it
(Alsabti, Ranka and Singh, "CLOUDS: A Decision Tree Classifier for Large Datasets", 1998). Only
bins that could beat the current best threshold are refined in later passes, so the result is
exact after a number of passes that is logarithmic in the row count.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from cohortml.models.training import Block, TrainingSet
from cohortml.operators.folds import Split

# Adjacent values must differ by more than this for a threshold to be placed between them.
MIN_GAP = 1e-7

# Limit the size of each pass's summary. Additional ranges are deferred to a later pass.
BINS_PER_PASS = 65_536
RANGES_PER_PASS = 16_384
_FEWEST_BINS, _MOST_BINS = 16, 1024

# Gains are prefiltered in floating point with this tolerance; the remainder are compared exactly.
_GAIN_TOLERANCE_FACTOR = 1 - 1e-9


class Node(NamedTuple):
    """The training rows of ``split`` that satisfy every ``(feature, threshold, is_above)`` test."""

    split: Split
    tests: tuple[tuple[int, float, bool], ...]
    rows: int
    positives: int


class SplitCandidate(NamedTuple):
    """A feature threshold, with the row and positive counts at or below it."""

    gain: Fraction
    feature: int
    threshold: float
    rows: int
    positives: int


class _SearchRange(NamedTuple):
    """The interval ``[low, high]``, with the counts below it and an upper bound on its gain."""

    node: Node
    feature: int
    low: float
    high: float
    rows_below: float = 0
    positives_below: float = 0
    bound: float = math.inf


def select_best_candidate(
    candidates: Iterable[SplitCandidate | None],
) -> SplitCandidate | None:
    """Return the highest-gain candidate, breaking ties by lowest feature index, then threshold."""
    return min(
        filter(None, candidates),
        key=lambda c: (-c.gain, c.feature, c.threshold),
        default=None,
    )


def find_split_candidates(
    training: TrainingSet,
    subsets: Mapping[Node, Collection[tuple[int, ...]]],
    tolerance: float,
) -> dict[Node, dict[int, SplitCandidate]]:
    """Return candidates by node and feature, including the best one for each feature subset.

    The best candidate's weighted Gini impurity may exceed the minimum by up to ``tolerance``.
    """
    candidates = {node: {} for node in subsets}
    profiles = {
        split: list(training.profiles(split).values())
        for split in {n.split for n in candidates}
    }
    pending = [
        _SearchRange(
            node,
            feature,
            profiles[node.split][feature].low,
            profiles[node.split][feature].high,
        )
        for node in subsets
        for feature in sorted(set().union(*subsets[node]))
    ]
    while pending:
        # Process ranges in LIFO order to keep the pending list short.
        pending, ranges = pending[:-RANGES_PER_PASS], pending[-RANGES_PER_PASS:]
        shape = (
            len(ranges),
            min(max(BINS_PER_PASS // len(ranges), _FEWEST_BINS), _MOST_BINS),
        )
        summary = training.summarize(
            partial(_compute_histograms, _build_range_layout(ranges), shape),
            _merge_histograms,
        )
        bins = _HistogramBins(ranges, summary)
        for node, candidate in bins.leading_cuts():
            candidates[node][candidate.feature] = select_best_candidate(
                [candidate, candidates[node].get(candidate.feature)]
            )
        min_gains = {
            node: _min_required_gains(node, subsets[node], candidates[node], tolerance)
            for node in candidates
        }
        pending = [r for r in pending if r.bound >= min_gains[r.node][r.feature]]
        pending += bins.promising([min_gains[r.node][r.feature] for r in ranges])
    return candidates


def _min_required_gains(
    node: Node,
    subsets: Collection[tuple[int, ...]],
    candidates: dict[int, SplitCandidate],
    tolerance: float,
) -> dict[int, float]:
    """Return the minimum gain each feature needs to match or beat the best in one of its subsets."""
    gains = {
        feature: float(candidate.gain) for feature, candidate in candidates.items()
    }
    min_gains = defaultdict(lambda: math.inf)
    for subset in subsets:
        best_gain = max(gains.get(feature, -math.inf) for feature in subset)
        for feature in subset:
            min_gains[feature] = min(
                min_gains[feature],
                best_gain * _GAIN_TOLERANCE_FACTOR + tolerance * node.rows**2 / 2,
            )
    return min_gains


class _HistogramBins:
    """Histograms from one pass, stored as arrays with one row per range and one column per bin."""

    def __init__(self, ranges: Sequence[_SearchRange], summary: np.ndarray):
        self.ranges = ranges
        self.rows, self.positives, negated_low, self.high = summary.reshape(
            4, len(ranges), -1
        )
        self.low = -negated_low
        counts = [
            (r.node.rows, r.node.positives, r.rows_below, r.positives_below)
            for r in ranges
        ]
        self.node_rows, self.node_positives, *counts_below = np.array(counts, float).T[
            :, :, None
        ]
        self.rows_through = counts_below[0] + self.rows.cumsum(axis=1)
        self.positives_through = counts_below[1] + self.positives.cumsum(axis=1)

    def leading_cuts(self) -> Iterable[tuple[Node, SplitCandidate]]:
        """Yield the best split candidates at the bin boundaries of each range."""
        suffix_min = np.minimum.accumulate(self.low[:, ::-1], axis=1)[:, ::-1]
        below = self.high[:, :-1]
        above = suffix_min[:, 1:]
        is_valid = np.isfinite(above - below) & (above - below > MIN_GAP)
        gains = np.where(
            is_valid, self._gain(self.rows_through, self.positives_through)[:, :-1], 0
        )
        for idx in zip(
            *np.nonzero(
                is_valid
                & (gains >= gains.max(axis=1, keepdims=True) * _GAIN_TOLERANCE_FACTOR)
            )
        ):
            node, feature = self.ranges[idx[0]][:2]
            rows = int(self.rows_through[idx])
            positives = int(self.positives_through[idx])
            excess = positives * node.rows - node.positives * rows
            gain = Fraction(excess**2, rows * (node.rows - rows))
            threshold = min(
                (below[idx] + above[idx]) / 2, np.nextafter(above[idx], -np.inf)
            )
            yield node, SplitCandidate(gain, feature, float(threshold), rows, positives)

    def promising(self, min_gains: Sequence[float]) -> list[_SearchRange]:
        """Return a search range for each bin whose gain bound meets its range's minimum gain."""
        rows_below = self.rows_through - self.rows
        positives_below = self.positives_through - self.positives
        corner_gains = [
            self._gain(rows_below + negatives + positives, positives_below + positives)
            for negatives in (0, self.rows - self.positives)
            for positives in (0, self.positives)
        ]
        bounds = np.max(corner_gains, axis=0)
        should_refine = (self.high - self.low > MIN_GAP) & (
            bounds >= np.array(min_gains)[:, None]
        )
        bin_stats = np.stack(
            [self.low, self.high, rows_below, positives_below, bounds], axis=-1
        )
        return [
            _SearchRange(*self.ranges[parent_idx][:2], *stats)
            for parent_idx, stats in zip(
                np.nonzero(should_refine)[0], bin_stats[should_refine].tolist()
            )
        ]

    def _gain(self, rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
        """Return the Gini gain for these left-child counts, scaled by ``node_rows**2 / 2``."""
        excess = positives * self.node_rows - self.node_positives * rows
        return excess**2 / np.maximum(rows * (self.node_rows - rows), 1)


def _build_range_layout(
    ranges: Sequence[_SearchRange],
) -> dict[int, dict[Node, np.ndarray]]:
    """Group the index, lower bound and upper bound of each range by feature and node."""
    layout = defaultdict(lambda: defaultdict(list))
    for idx, search_range in enumerate(ranges):
        layout[search_range.feature][search_range.node].append(
            (idx, search_range.low, search_range.high)
        )
    return {
        feature: {node: np.array(intervals).T for node, intervals in nodes.items()}
        for feature, nodes in layout.items()
    }


def _compute_histograms(
    layout: dict[int, dict[Node, np.ndarray]], shape: tuple[int, int], block: Block
) -> np.ndarray:
    """Compute the row count, positive count, negated minimum and maximum per range and bin."""

    @cache
    def get_node_mask(node: Node) -> np.ndarray:
        mask = block.trains(node.split)
        for feature, threshold, is_above in node.tests:
            mask &= (block.values[feature] > threshold) == is_above
        return mask

    summary = np.empty((4, *shape))
    edge_fractions = np.linspace(0, 1, shape[1] + 1)
    for feature, nodes in layout.items():
        order = np.argsort(block.values[feature])
        sorted_values = block.values[feature][order]
        sorted_labels = block.labels[order]
        for node, (range_indices, low, high) in nodes.items():
            edges = np.minimum(
                low[:, None] + np.outer(high - low, edge_fractions), high[:, None]
            )
            edges[:, -1] = np.nextafter(high, np.inf)
            first, last = np.searchsorted(
                sorted_values, [low.min(), edges[:, -1].max()]
            )
            row_indices = first + np.flatnonzero(get_node_mask(node)[order[first:last]])
            values = np.append(sorted_values[row_indices], np.inf)
            cum_positives = np.append(0, sorted_labels[row_indices].cumsum())
            edge_indices = np.searchsorted(values, edges)
            starts = edge_indices[:, :-1]
            stops = edge_indices[:, 1:]
            summary[:, range_indices.astype(int)] = (
                stops - starts,
                cum_positives[stops] - cum_positives[starts],
                -values[starts],
                values[stops - 1],
            )
    summary[2:, summary[0] == 0] = -np.inf
    return summary.ravel()


def _merge_histograms(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    half = len(first) // 2
    return np.concatenate(
        [first[:half] + second[:half], np.maximum(first[half:], second[half:])]
    )
