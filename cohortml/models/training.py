"""Training data, summarized through feature profiles or block-wise aggregation.

Rows stay on the executors. On each iteration, a trainer requests a summary whose size depends
only on the models, then updates all of them from it. One pass covers every split and feature
subset.
"""

import math
from bisect import insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when
from pyspark.sql.types import BinaryType, StructType

from cohortml.operators.folds import ALL_ROWS, Split, explode_repeats, with_single_fold
from cohortml.operators.scaling import Moments, moments_of
from cohortml.runtime import run_concurrently, compute_once, spread
from cohortml.schema import CLASSES, FEATURES, LABEL

# Maximum number of partial summaries merged by a single task or the driver.
FAN_IN = 32

_BATCHES_PER_BLOCK = 8
_BLOCK_SCHEMA = "values binary, labels binary, folds binary"
_SUMMARY_SCHEMA = StructType().add("summary", BinaryType())


@dataclass(frozen=True)
class FitSpec:
    """The feature subset and training split for a single model fit."""

    features: tuple[str, ...] = FEATURES
    split: Split = ALL_ROWS


class Block(NamedTuple):
    """A batch of rows as NumPy arrays within a task. Each array's last axis indexes the rows."""

    values: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    def trains(self, split: Split) -> np.ndarray:
        return self.folds[split.repeat_no] != split.fold


@dataclass(frozen=True)
class Profile:
    """Per-class moments and value range of one feature over a split's training rows."""

    classes: tuple[Moments, Moments] = (Moments(), Moments())
    low: float = math.inf
    high: float = -math.inf

    @property
    def overall(self) -> Moments:
        return self.classes[0] + self.classes[1]

    def including(
        self, label: int, moments: Moments, low: float, high: float
    ) -> "Profile":
        class_moments = list(self.classes)
        class_moments[label] += moments
        return Profile(
            tuple(class_moments), min(self.low, float(low)), max(self.high, float(high))
        )


class TrainingSet:
    """A DataFrame with finite features, a binary label and, for cross-validation, ``folds``.

    The input is scanned several times, so it should be materialized or checkpointed. Use this
    class as a context manager to unpersist its cached blocks on exit.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str] = FEATURES):
        self.rows = rows if "folds" in rows.columns else with_single_fold(rows)
        self.features = tuple(features)
        self._blocks = None
        self._fold_summaries = compute_once(self._summarize_folds)
        self._packed = compute_once(self._pack_rows)

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        if self._blocks is not None:
            self._blocks.unpersist()

    def prepare(self) -> None:
        """Profile and pack the rows concurrently, since iterative trainers need both."""
        run_concurrently(self.rows.sparkSession, self._fold_summaries, self._packed)

    def profiles(self, split: Split) -> dict[str, Profile]:
        """Return each feature's profile, aggregated over the split's training folds."""
        profiles = dict.fromkeys(self.features, Profile())
        for fold, label, summaries in self._fold_summaries()[split.repeat_no]:
            if fold != split.fold:
                for name, (moments, low, high) in zip(self.features, summaries):
                    profiles[name] = profiles[name].including(
                        label, Moments(*moments), low, high
                    )
        return profiles

    def class_sizes(self, split: Split) -> list[int]:
        sizes = [0, 0]
        for fold, label, summaries in self._fold_summaries()[split.repeat_no]:
            if fold != split.fold:
                sizes[label] += Moments(*summaries[0][0]).count
        return sizes

    def require_both_classes(self, fits: Sequence[FitSpec]) -> None:
        for split in sorted({fit.split for fit in fits}):
            for label, size in zip(CLASSES, self.class_sizes(split)):
                if not size:
                    split_suffix = "" if split == ALL_ROWS else f" of {split}"
                    raise ValueError(
                        f"The training rows{split_suffix} lack class {label}"
                    )

    def summarize(
        self, summarize_block: Callable[[Block], np.ndarray], merge: Callable = np.add
    ) -> np.ndarray:
        """Summarize every block in a single pass and merge the results with a tree reduction.

        Summaries are flat float64 arrays.
        """

        def merge_partition(
            summaries: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            first = next(summaries, None)
            if first is not None:
                yield pa.record_batch(
                    {"summary": [reduce(merge, summaries, first).tobytes()]}
                )

        blocks_df, num_partitions = self._packed()
        partials_df = blocks_df.mapInArrow(
            lambda batches: merge_partition(
                map(summarize_block, _unpack_blocks(batches))
            ),
            _SUMMARY_SCHEMA,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partials_df = partials_df.repartitionById(
                num_partitions, spark_partition_id()
            ).mapInArrow(
                lambda batches: merge_partition(_decode_summaries(batches)),
                _SUMMARY_SCHEMA,
            )
        return reduce(merge, _decode_summaries(partials_df.toArrow().to_batches()))

    def _summarize_folds(self) -> dict[int, list[tuple]]:
        """Collect statistics per repeat, fold and class, raising on invalid labels or features."""
        agg_exprs = [
            struct(moments_of(name), F.min(name), F.max(name)) for name in self.features
        ]
        valid_label = when(col(LABEL).isin(*CLASSES), col(LABEL).cast("int"))
        grouped = explode_repeats(self.rows).groupBy("repeat_no", "fold", valid_label)
        fold_stats = grouped.agg(F.count("*"), *agg_exprs).collect()

        by_repeat = defaultdict(list)
        for repeat_no, fold, label, row_count, *summary in fold_stats:
            if label is None:
                raise ValueError(f"{LABEL} must be 0 or 1 in every training row")
            for name, ((count, mean, _), *_) in zip(self.features, summary):
                if count < row_count or not math.isfinite(mean):
                    raise ValueError(
                        f"{name} must be a finite number in every training row"
                    )
            insort(by_repeat[repeat_no], (fold, label, summary))
        return by_repeat

    def _pack_rows(self) -> tuple[DataFrame, int]:
        feature_exprs = [f"double(`{name}`)" for name in self.features]
        rows = spread(self.rows.selectExpr(LABEL, "folds", *feature_exprs))
        self._blocks = rows.mapInArrow(_pack_blocks, _BLOCK_SCHEMA).persist()
        return self._blocks, self._blocks.rdd.getNumPartitions()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into binary blocks to avoid per-row conversion costs in later passes."""
    for batch_group in batched(batches, _BATCHES_PER_BLOCK):
        labels, folds, *values = pa.concat_batches(batch_group).columns
        block = Block(
            np.array(values, np.float64),
            labels.to_numpy().astype(np.int8),
            folds.flatten().to_numpy().reshape(len(labels), -1).T.astype(np.int16),
        )
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in block._asdict().items()}
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for values, labels, folds in zip(*batch.columns):
            labels = np.frombuffer(labels.as_buffer(), np.int8)
            yield Block(
                np.frombuffer(values.as_buffer(), np.float64).reshape(-1, len(labels)),
                labels,
                np.frombuffer(folds.as_buffer(), np.int16).reshape(-1, len(labels)),
            )


def _decode_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(summary.as_buffer())
        for batch in batches
        for summary in batch["summary"]
    )
