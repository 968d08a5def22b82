"""Pack tokenized documents into sequences of bounded length, splitting only those that do not fit.

Pieces longer than a third of the capacity are paired by greedy matching; shorter ones then fill the
gaps using best-fit decreasing. Pieces of equal length are interchangeable, so the whole corpus is
packed at once from its length histogram. The plan's size depends only on the capacity, and each
piece is joined to the plan by its length and its rank among pieces of that length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortml.llm import arrays
from cohortml.llm.documents import select_keyed_texts
from cohortml.llm.storage import keep
from cohortml.llm.tokens import Encoder, broadcast_tokenizer, get_worker_instance
from cohortml.runtime import create_local_dataframe

CAPACITY = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Assignment of equal-length pieces, from ``first_rank``, to consecutive sequences at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


class _FreeSpace(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def split_into_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``PIECE_SCHEMA``, with token ids as little-endian 32-bit integers. Only a document's
    first piece can be shorter than ``capacity``. A null or empty text produces just ``end_id``.
    Every row is tokenized, including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    split_batches = partial(
        _tokenize_and_split,
        broadcast_tokenizer(documents.sparkSession, tokenizer),
        capacity,
        end_id,
    )
    return (
        select_keyed_texts(documents)
        .select("doc_id", "text")
        .mapInArrow(split_batches, PIECE_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths
    raise ``ValueError``. Other columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. The result does not depend on the order or partitioning of the
    input. Empty input returns no rows.
    """
    materialized = keep(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_dataframe(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )
    assigned = (
        _rank_within_length(materialized, histogram)
        .join(broadcast(plan), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .filter("place >= 0 AND place < pieces")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "offset + place % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a bin-packing plan for ``histogram[length]`` pieces of each length."""
    planner = _PackingPlanner(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        planner.match(
            length,
            large_lengths[
                bisect_left(large_lengths, length - capacity, key=lambda x: -x) :
            ],
        )
    for length in lengths[len(large_lengths) :]:
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._unplaced = dict(histogram)
        self._gaps: list[_FreeSpace] = []
        self._sequences = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        """Pair pieces of ``length`` with the longest remaining candidates; place the rest singly."""
        for other_length in candidate_lengths:
            if not self._unplaced[length]:
                return
            available = self._unplaced[other_length] // (
                2 if other_length == length else 1
            )
            if num_pairs := min(self._unplaced[length], available):
                self._leave(
                    self._place(
                        other_length, self._place(length, self._open(num_pairs))
                    )
                )
        if self._unplaced[length]:
            self._leave(self._place(length, self._open(self._unplaced[length])))

    def best_fit(self, length: int) -> None:
        """Place each piece of ``length`` in the smallest gap that fits it, or in a new sequence."""
        while num_unplaced := self._unplaced[length]:
            gap_idx = bisect_left(self._gaps, (length,))
            if gap_idx < len(self._gaps):
                gap = self._gaps.pop(gap_idx)
            else:
                gap = self._open(max(1, num_unplaced // (self._capacity // length)))
            per_sequence = min(gap.room // length, num_unplaced)
            num_used = min(gap.sequences, num_unplaced // per_sequence)
            self._leave(
                _FreeSpace(
                    gap.room, gap.first_sequence + num_used, gap.sequences - num_used
                )
            )
            self._leave(
                self._place(length, gap._replace(sequences=num_used), per_sequence)
            )

    def _open(self, num_sequences: int) -> _FreeSpace:
        self._sequences += num_sequences
        return _FreeSpace(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _place(self, length: int, gap: _FreeSpace, per_sequence: int = 1) -> _FreeSpace:
        """Place ``per_sequence`` pieces in each sequence of ``gap`` and return the remaining space."""
        first_rank = self._histogram[length] - self._unplaced[length]
        num_pieces = per_sequence * gap.sequences
        offset = self._capacity - gap.room
        self.placements.append(
            Placement(
                length, first_rank, num_pieces, per_sequence, gap.first_sequence, offset
            )
        )
        self._unplaced[length] -= num_pieces
        return gap._replace(room=gap.room - per_sequence * length)

    def _leave(self, gap: _FreeSpace) -> None:
        if gap.room and gap.sequences:
            insort(self._gaps, gap)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and 0-based ``rank`` in that length.

    To avoid skew, the n pieces of each length are hashed into about sqrt(n) groups, which limits the
    partitions of both windows to about sqrt(n) rows.
    """
    groups_per_length = [
        (length, math.isqrt(count)) for length, count in histogram.items()
    ]
    groups_per_length = create_local_dataframe(
        pieces.sparkSession, groups_per_length, "length bigint, groups bigint"
    )
    salted = (
        pieces.select("length", struct("*").alias("row"))
        .join(broadcast(groups_per_length), "length")
        .withColumn("group", pmod(xxhash64("row.doc_id", "row.piece"), "groups"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("earlier", preceding_count)
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "row.doc_id", "row.piece", "row"
    )
    rank = col("earlier") + row_number().over(group_window) - 1
    with_offsets = salted.join(group_offsets.hint("shuffle_hash"), ["length", "group"])
    return with_offsets.select("length", "row", rank.alias("rank"))


def _tokenize_and_split(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches):
        token_ids, offsets = get_worker_instance(shared, Encoder).encode(
            batch["text"], end_id
        )
        lengths = np.diff(offsets)
        piece_counts = -(-lengths // capacity)
        doc_idx = arrays.lengths_to_parent_indices(piece_counts)
        piece_idx = arrays.ranges(0, piece_counts)
        ends = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": arrays.to_binary_array(
                    token_ids, arrays.lengths_to_offsets(ends - starts)
                ),
            }
        )
