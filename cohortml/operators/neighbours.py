"""Exact per-feature nearest-neighbour counts for multiple splits, using a single sort.

A point is one row's value of one feature. Its radius is the distance to the k-th nearest other
point of its class, and its neighbours are the points of any class strictly inside that radius.

Points are range-partitioned into blocks of bounded size. Ties are broken by a hash, so even a
binary feature causes no skew. Only the k points of a class nearest to a block can have radii that
overlap it, and those radii depend on k further points. Each block therefore receives a halo of 2k
points per class, split and side, and is processed independently, however far apart the classes are.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cohortml.operators import joins
from cohortml.operators.folds import Split
from cohortml.runtime import arrow_schema, checkpoint

# The k of the k-nearest-neighbour estimator.
NUM_NEIGHBOURS = 3

# A block takes 18 MB with ten repeats, and a task needs about three times that. Larger inputs
# increase the number of blocks, not the block size.
POINTS_PER_BLOCK = 500_000

_HALO_SIZE = 2 * NUM_NEIGHBOURS

# Chunk size for counting, chosen so that one chunk's arrays fit in the CPU cache.
_STRIDE = 16_384

# Values are quantized to a grid of about 1e-9 of their typical distance from the median. This makes
# differences exact, which matters because the k-th neighbour lies exactly on the radius boundary.
_GRID_BITS = 30

# That distance is estimated from this many points per feature, making it robust to outliers.
# Relative differences below _ROUNDING_ERROR are treated as artifacts of summation order.
_SAMPLED_POINTS = 256
_ROUNDING_ERROR = 2.0**-46

# Halos are serialized as a struct of arrays, which is half the size of an array of structs.
_HALO_FIELDS = ("sender", "position", "split", "label", "step", "noise")
_HALO_POINT_BYTES = 32

_POINT_SCHEMA = "position int, split int, label int, step double, noise double"
_BLOCK_SCHEMA = f"block int, runs binary, places binary, folds binary, edges array<struct<{_POINT_SCHEMA}>>"

# A row is either a final count (`tally` points with `settled` neighbours each) or a partial count
# (this block contributes `tally` neighbours to the boundary point identified by `step`, `noise`).
_COUNT_SCHEMA = f"{_POINT_SCHEMA}, settled bigint, tally bigint"


class _Points(NamedTuple):
    """Points sorted by position, label and coordinate.

    ``places`` holds the coordinates as complex numbers, ``step + noise * i``. NumPy orders complex
    numbers by their real part first, so the noise only breaks ties. ``runs`` holds the position,
    label, start and stop of each class, so a class can be sliced without an index array or a copy.
    """

    runs: np.ndarray
    places: np.ndarray
    folds: np.ndarray

    @classmethod
    def sort(cls, batches: Iterator[pa.RecordBatch]) -> "_Points | None":
        """Concatenate and sort the batches, if any, copying at most one column at a time."""
        if not (
            column_chunks := list(
                zip(*[_unpack_point_columns(batch.column(0)) for batch in batches])
            )
        ):
            return None
        positions, labels, coords, folds = [
            np.concatenate(column_chunks.pop(0), axis=-1)
            for _ in range(len(column_chunks))
        ]
        order = np.lexsort([coords, labels, positions])
        for column in (positions, labels, coords, *folds):
            column[:] = column[order]
        boundaries = (
            np.flatnonzero((np.diff(positions) != 0) | (np.diff(labels) != 0)) + 1
        )
        starts = np.append(0, boundaries)
        stops = np.append(boundaries, len(coords))
        runs = np.column_stack([positions[starts], labels[starts], starts, stops])
        return cls(runs.astype(np.int64), coords, folds)

    @classmethod
    def from_row(cls, block: pa.StructScalar) -> "_Points":
        """Return a zero-copy view of the points in a serialized block."""
        coords = np.frombuffer(block["places"].as_buffer(), np.complex128)
        return cls(
            np.frombuffer(block["runs"].as_buffer(), np.int64).reshape(-1, 4),
            coords,
            np.frombuffer(block["folds"].as_buffer(), np.int16).reshape(
                -1, len(coords)
            ),
        )

    def groups(
        self, splits: Sequence[Split]
    ) -> Iterator[tuple[int, int, dict[int, np.ndarray]]]:
        """Yield the training coordinates by label for each feature position and split index."""
        for position, runs in groupby(self.runs.tolist(), key=lambda run: run[0]):
            class_slices = {label: slice(start, stop) for _, label, start, stop in runs}
            for split_idx, (repeat_no, fold) in enumerate(splits):
                train_coords = {
                    label: self.places[class_slice].compress(
                        self.folds[repeat_no, class_slice] != fold
                    )
                    for label, class_slice in class_slices.items()
                }
                yield position, split_idx, train_coords


class _PointStats(NamedTuple):
    """Point count, upper bound on the number of classes, and grid spacing per feature position."""

    points: int
    classes: int
    grids: dict[int, float]


class _Halo(NamedTuple):
    """Coordinates of one class's nearest points in the preceding and following blocks."""

    before: list[complex]
    after: list[complex]


def count_neighbours(
    points_df: DataFrame, splits: Sequence[Split], seed: int
) -> DataFrame:
    """Count ``points`` by number of ``neighbours``, per ``position``, ``split`` and ``label``.

    The input has the columns ``key, position, value, label, folds``, with finite values and one
    row per key and position. ``split`` is an index into ``splits``. A point counts as its own
    neighbour, and classes with a single member are excluded.
    """
    stats = _collect_point_stats(points_df)
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = parallelism * (1 + stats.points // (parallelism * POINTS_PER_BLOCK))
    blocks_df = _build_sorted_blocks(points_df, stats.grids, num_blocks, splits, seed)
    halos_df = (
        _halo_points(blocks_df)
        .groupBy("block")
        .agg(collect_list(struct(*_HALO_FIELDS)).alias("halo"))
        .withColumn("halo", struct(*[f"halo.{name}" for name in _HALO_FIELDS]))
    )
    # A block's halo holds at most 2k points per side, class and split, regardless of the row count.
    # Broadcast the halos when they are small enough, to avoid shuffling the blocks.
    blocks_df = blocks_df.drop("edges")
    max_halo_points = num_blocks * 2 * _HALO_SIZE * stats.classes * len(splits)
    if max_halo_points * _HALO_POINT_BYTES <= joins.BROADCAST_BYTES:
        halos_df = broadcast(halos_df)
    else:
        blocks_df, halos_df = (
            df.repartitionById(num_blocks, "block") for df in (blocks_df, halos_df)
        )
        halos_df = halos_df.hint("shuffle_hash")
    totals_df = (
        blocks_df.join(halos_df, "block", "left")
        .mapInArrow(
            partial(_count_neighbours_in_blocks, splits, arrow_schema(_COUNT_SCHEMA)),
            _COUNT_SCHEMA,
        )
        .groupBy("position", "split", "label", "step", "noise", "settled")
        .agg(F.sum("tally").alias("tally"))
        .repartition("position", "split")
    )
    return totals_df.selectExpr(
        "position",
        "split",
        "label",
        "coalesce(settled, tally) as neighbours",
        "if(settled is null, 1, tally) as points",
    )


def _collect_point_stats(points_df: DataFrame) -> _PointStats:
    """Count points and classes, and derive each feature's grid from one sample per hash bucket."""
    buckets_pdf = (
        points_df.groupBy("position", pmod(xxhash64("key"), lit(_SAMPLED_POINTS)))
        .agg(
            F.count("*").alias("points"),
            min_by("value", xxhash64("key")).alias("sampled"),
            *[F.min(name).alias(f"min_{name}") for name in ("value", "label")],
            *[F.max(name).alias(f"max_{name}") for name in ("value", "label")],
        )
        .toArrow()
        .to_pandas()
    )
    grid_spacings = {
        position: _grid_spacing(
            group.sampled.to_numpy(), group[["min_value", "max_value"]].to_numpy()
        )
        for position, group in buckets_pdf.groupby("position")
    }
    max_classes = (
        int(buckets_pdf.max_label.max()) - int(buckets_pdf.min_label.min()) + 1
        if grid_spacings
        else 0
    )
    return _PointStats(int(buckets_pdf.points.sum()), max_classes, grid_spacings)


def _grid_spacing(samples: np.ndarray, extremes: np.ndarray) -> float:
    """Return a power-of-two grid spacing, using the bucket extremes if all samples are equal."""
    median = np.quantile(samples, 0.5, method="lower")
    for values in (samples, extremes):
        distances = np.abs(values - median)
        distances = distances[distances > _ROUNDING_ERROR * abs(median)]
        if distances.size:
            _, exponent = math.frexp(
                math.sqrt(0.5) * np.quantile(distances, 0.5, method="lower")
            )
            return max(2.0 ** (exponent - _GRID_BITS), math.ulp(0))
    return 2.0**-_GRID_BITS


def _build_sorted_blocks(
    points_df: DataFrame,
    grid_spacings: dict[int, float],
    count: int,
    splits: Sequence[Split],
    seed: int,
) -> DataFrame:
    """Range-partition the points into ``count`` sorted blocks, with one row per block.

    The result is checkpointed because the range boundaries are sampled and could change on
    recomputation.
    """
    spacing_literals = ", ".join(
        f"{grid_spacings.get(i, 1.0)!r}D"
        for i in range(max(grid_spacings, default=0) + 1)
    )
    spacing_sql = f"array({spacing_literals})[position]"

    # Limit the noise to 50 bits so that its sums and differences are exact in a double.
    quantized_df = points_df.selectExpr(
        "position",
        f"if(abs(value / {spacing_sql}) < pow(2, 53), rint(value / {spacing_sql}) * {spacing_sql}, value) as step",
        f"double(shiftright(xxhash64({seed:d}L, position, key), 14)) as noise",
        "label",
        "folds",
    )
    # Serialization to Python has a per-column overhead, so pack each point into a single array.
    blocks_df = (
        quantized_df.repartitionByRange(count, "position", "step", "noise")
        .selectExpr("concat(array(step, noise, position, label), folds)")
        .mapInArrow(
            partial(_pack_block, splits, arrow_schema(_BLOCK_SCHEMA)), _BLOCK_SCHEMA
        )
    )
    return checkpoint(blocks_df)


def _halo_points(blocks_df: DataFrame) -> DataFrame:
    """Replicate each boundary point to every other block whose halo for that class includes it."""
    split_window = Window.partitionBy("position", "split")
    class_window = Window.partitionBy("position", "split", "label").orderBy(
        "step", "noise"
    )
    first_block = coalesce(
        lag("sender", _HALO_SIZE).over(class_window), F.min("sender").over(split_window)
    )
    last_block = coalesce(
        lead("sender", _HALO_SIZE).over(class_window),
        F.max("sender").over(split_window),
    )
    return (
        blocks_df.selectExpr("block as sender", "inline(edges)")
        .repartition("position", "split")
        .withColumn("reach", sequence(first_block, last_block))
        .withColumn("block", explode("reach"))
        .where("block != sender")
    )


def _pack_block(
    splits: Sequence[Split], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a partition and pack it into one row, with each class's boundary points in ``edges``."""
    if (points := _Points.sort(batches)) is None:
        return
    edges = []
    for position, split_idx, coords_by_label in points.groups(splits):
        for label, coords in coords_by_label.items():
            boundary_coords = (
                coords[:_HALO_SIZE].tolist()
                + coords[_HALO_SIZE:][-_HALO_SIZE:].tolist()
            )
            edges += [
                (position, split_idx, label, coord.real, coord.imag)
                for coord in boundary_coords
            ]
    binary_columns = {
        name: _as_binary(array) for name, array in points._asdict().items()
    }
    columns = {
        "block": [TaskContext.get().partitionId()],
        **binary_columns,
        "edges": [edges],
    }
    yield pa.RecordBatch.from_pydict(columns, schema)


def _unpack_point_columns(arrays: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Unpack array-encoded points into positions, labels, coordinates and folds."""
    step, noise, position, label, *folds = (
        arrays.flatten().to_numpy().reshape(len(arrays), -1).T
    )
    coords = step + 1j * noise
    folds = np.array(folds, np.int16)
    return position.astype(np.int32), label.astype(np.int32), coords, folds


def _as_binary(array: np.ndarray) -> pa.BinaryArray:
    """Wrap the bytes of ``array`` in a single-element binary array without copying."""
    offsets = pa.py_buffer(np.array([0, array.nbytes], np.int32))
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, offsets, pa.py_buffer(array.ravel())]
    )


def _count_neighbours_in_blocks(
    splits: Sequence[Split], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        halos = defaultdict(lambda: defaultdict(lambda: _Halo([], [])))
        block_id = block["block"].as_py()
        halo_fields = block["halo"].as_py() or {}
        for source_block_id, position, split_idx, label, step, noise in zip(
            *halo_fields.values()
        ):
            halo = halos[position, split_idx][label]
            side = halo.before if source_block_id < block_id else halo.after
            side.append(complex(step, noise))
        rows = [
            (position, split_idx, *count_row)
            for position, split_idx, coords_by_label in _Points.from_row(block).groups(
                splits
            )
            for count_row in _count_block_neighbours(
                coords_by_label, halos[position, split_idx]
            )
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _count_block_neighbours(
    coords_by_label: dict[int, np.ndarray], halos: dict[int, _Halo]
) -> Iterator[tuple]:
    """Count the neighbours of a block's local and halo points for one feature and split."""
    local_by_label, padded_by_label = {}, {}
    for label in coords_by_label.keys() | halos.keys():
        local_coords = coords_by_label.get(label, np.empty(0, np.complex128))
        padded_coords = np.concatenate(
            [np.sort(halos[label].before), local_coords, np.sort(halos[label].after)]
        )
        if len(padded_coords) > 1:
            local_by_label[label], padded_by_label[label] = local_coords, padded_coords

    for label, counts in _count_other_class_neighbours(local_by_label, padded_by_label):
        start = len(halos[label].before)
        stop = start + len(local_by_label[label])
        # A point's same-class neighbours are itself and its k - 1 nearest points.
        counts[start:stop] += _k(padded_by_label[label])

        histogram = np.bincount(counts[start:stop][NUM_NEIGHBOURS:-NUM_NEIGHBOURS])
        for neighbour_count in np.flatnonzero(histogram).tolist():
            yield label, None, None, neighbour_count, int(histogram[neighbour_count])
        boundary_indices = {
            end + offset
            for end in (start, stop)
            for offset in range(-NUM_NEIGHBOURS, NUM_NEIGHBOURS)
        }
        for i in boundary_indices:
            if 0 <= i < len(counts) and counts[i]:
                yield label, padded_by_label[label][i].real, padded_by_label[label][
                    i
                ].imag, None, int(counts[i])


def _count_other_class_neighbours(
    local_by_label: dict[int, np.ndarray], padded_by_label: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each class, count the local points of other classes within each of its points' radii."""
    if len(padded_by_label) == 2:
        for label, other_label in permutations(padded_by_label):
            yield label, _count_within_radii(
                padded_by_label[label], local_by_label[other_label]
            )
    elif padded_by_label:
        all_coords = np.sort(np.concatenate(list(local_by_label.values())))
        for label, coords in padded_by_label.items():
            yield label, _count_within_radii(coords, all_coords) - _count_within_radii(
                coords, local_by_label[label]
            )


def _count_within_radii(class_coords: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Count the ``points`` strictly inside the radius of each point in ``class_coords``."""
    k = _k(class_coords)
    counts = np.empty(len(class_coords), np.int64)
    for start in range(0, len(class_coords), _STRIDE):
        pad_start = max(0, start - k)
        centres = class_coords[start : start + _STRIDE]
        radii = _kth_neighbour_distances(
            class_coords[pad_start : start + _STRIDE + k], k
        )[start - pad_start :][: len(centres)]
        lower, upper = centres - radii, centres + radii
        candidates = points[slice(*np.searchsorted(points, [lower[0], upper[-1]]))]
        below_upper = _count_below(candidates, upper, inclusive=False)
        counts[start : start + _STRIDE] = below_upper - _count_below(
            candidates, lower, inclusive=True
        )
    return np.maximum(counts, 0, out=counts)


def _k(class_coords: np.ndarray) -> int:
    return min(NUM_NEIGHBOURS, len(class_coords) - 1)


def _kth_neighbour_distances(coords: np.ndarray, k: int) -> np.ndarray:
    """Return each sorted point's distance to its k-th nearest neighbour, searching both sides."""
    left, right = {}, {}
    for offset in range(1, k + 1):
        distances = np.full(len(coords) + offset, np.inf, np.complex128)
        np.subtract(coords[offset:], coords[:-offset], out=distances[offset:-offset])
        left[offset], right[offset] = distances[:-offset], distances[offset:]
    two_sided = [np.maximum(left[offset], right[k - offset]) for offset in range(1, k)]
    return reduce(np.minimum, two_sided, np.minimum(left[k], right[k]))


def _count_below(points: np.ndarray, bounds: np.ndarray, inclusive: bool) -> np.ndarray:
    """Count the points below each bound.

    Both arrays must be sorted. The shorter one is binary-searched in the longer one.
    """
    if len(bounds) <= len(points):
        return np.searchsorted(points, bounds, side="right" if inclusive else "left")
    insertion_indices = np.searchsorted(
        bounds, points, side="left" if inclusive else "right"
    )
    return np.bincount(insertion_indices, minlength=len(bounds) + 1).cumsum()[:-1]
