"""Run an exact, blocked set-similarity join within groups, without materializing a row per pair.

Each group has inner members, which already form one connected component and need no comparison
with each other, and outer members. Both are hash-partitioned into blocks of bounded size. Each task
multiplies the incidence matrices of an outer block and one other block, and returns only the edges
needed to connect the matches it found.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, when

from cohortml.llm import arrays
from cohortml.llm.components import local_components

# A set's weight is its size plus a fixed overhead, which bounds both sets and elements per block.
BLOCK_WEIGHT = 500_000
_SET_OVERHEAD = 500

_COLUMNS_AT_ONCE = 4096


def count_blocks(members: DataFrame) -> DataFrame:
    """Return the number of ``outer_blocks`` and ``inner_blocks`` for each ``group``.

    ``members`` has the columns ``group``, ``doc_id``, ``component`` and ``size``. A group's id is
    the component id of its inner members.
    """
    weight = col("size") + _SET_OVERHEAD
    is_inner = col("component") == col("group")
    return members.groupBy("group").agg(
        ceil(F.sum(when(is_inner, 0).otherwise(weight)) / BLOCK_WEIGHT).alias(
            "outer_blocks"
        ),
        ceil(F.sum(when(is_inner, weight).otherwise(0)) / BLOCK_WEIGHT).alias(
            "inner_blocks"
        ),
    )


def link_in_blocks(
    members: DataFrame, sets: DataFrame, meets_threshold: Callable
) -> DataFrame:
    """Return component edges ``a``, ``b`` where ``meets_threshold(overlap, size, other_size)``."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, meets_threshold)

    block_expr = """if(component = group, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),
                  pmod(xxhash64(doc_id), outer_blocks))"""
    other_blocks_expr = "explode(sequence(0L, outer_blocks + if(component = group, 0, inner_blocks) - 1))"
    block_assignments = (
        members.join(count_blocks(members).filter("outer_blocks > 0"), "group")
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .selectExpr(
            "group",
            "component",
            "shingles",
            f"{block_expr} AS own",
            f"{other_blocks_expr} AS other",
        )
    )
    tiles = block_assignments.groupBy(
        "group", least("own", "other"), greatest("own", "other")
    )
    return tiles.applyInArrow(compare, "a bigint, b bigint")


def _compare_tile(tile: pa.Table, meets_threshold: Callable) -> pa.Table:
    own_block, other_block, component = (
        tile[name].to_numpy() for name in ("own", "other", "component")
    )
    left = np.flatnonzero(own_block <= other_block)
    right = np.flatnonzero(own_block >= other_block)
    shingles = tile["shingles"].combine_chunks()
    sizes = arrays.list_lengths(shingles).astype(np.int64)
    overlaps = _intersection_sizes(shingles.flatten().to_numpy(), sizes, left, right)
    rows, columns = np.nonzero(
        meets_threshold(overlaps, sizes[left, None], sizes[right])
    )
    nodes, roots = local_components(component[left[rows]], component[right[columns]])
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _intersection_sizes(elements, sizes, left, right) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set but itself."""
    order = np.argsort(elements)
    is_first = arrays.run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = arrays.lengths_to_parent_indices(sizes)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
