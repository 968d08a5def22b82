import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortml.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_pack(lengths, capacity):
    """Pack pieces one at a time and return the sorted loads (tokens per sequence)."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if paired_length := max(
            (n for n in large if n + loads[-1] <= capacity), default=0
        ):
            large.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def check_contiguous_loads(placements):
    """Assert that (sequence, offset, length) placements are contiguous; return the sorted loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_reference_packing(lengths):
    placements = [
        (run.first_sequence + sequence, run.offset + slot * run.length, run.length)
        for run in plan_packing(Counter(lengths), 30)
        for sequence, slot in (divmod(i, run.per_sequence) for i in range(run.pieces))
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert check_contiguous_loads(placements) == reference_pack(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 20_000


def test_packing_is_independent_of_partitioning(spark):
    lengths = [random.Random(n).choice([5, 5, 5, 20, n % 20 + 1]) for n in range(400)]
    pieces = create_local_dataframe(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    pieces = with_conflicting_columns(
        pieces, "offset", "rank", "group", "pieces", "place"
    )
    single_partition_rows, multi_partition_rows = (
        pack_pieces(pieces.repartition(n), 20).collect() for n in (1, 5)
    )
    assert_same_rows(single_partition_rows, multi_partition_rows)
    placements = [
        (row.sequence_id, row.offset, row.length) for row in single_partition_rows
    ]
    assert check_contiguous_loads(placements) == reference_pack(lengths, 20)
    assert {row.rank for row in single_partition_rows} == {"mine"}


def test_sequences_preserve_all_document_tokens(spark, encode):
    rows = [(n, random_text(n, n)) for n in range(40)] + [
        (41, " a" * 63),
        (42, " a" * 64),
    ]
    rows += [*edge_case_documents(), (None, "no id"), (50, "twice"), (50, "twice")]
    packed = pack_pieces(
        split_into_pieces(with_conflicting_columns(documents(spark, rows), "ids"), 64),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 64
    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, a, ids[a:b])
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.collect()
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert not pack_pieces(split_into_pieces(documents(spark, []))).collect()


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        pack_pieces(
            create_local_dataframe(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA),
            20,
        )
