"""Assign rows to cross-validation folds.

Assignments are stored in a ``folds`` array column with one element per repeat, so all splits
share a single copy of the data.
"""

import hashlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode

from cohortml.runtime import create_local_dataframe, balanced_task_count
from cohortml.schema import KEY, LABEL

_MAX_FOLDS = 32_767


class Split(NamedTuple):
    """A train/validation split that holds out one fold of one repeat and trains on the rest."""

    repeat_no: int
    fold: int

    def held_out(self) -> Column:
        return col("folds")[self.repeat_no] == self.fold


# No row is assigned to fold -1, so this split trains on every row.
ALL_ROWS = Split(0, -1)


@dataclass(frozen=True)
class FoldPlan:
    """Repeated k-fold configuration: ``repeats`` independent shuffles into ``folds`` folds."""

    folds: int = 5
    repeats: int = 10
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.folds <= _MAX_FOLDS or self.repeats < 1:
            raise ValueError(
                f"Validation needs 2 to {_MAX_FOLDS} folds and at least one repeat"
            )

    @property
    def splits(self) -> list[Split]:
        return [
            Split(repeat, fold)
            for repeat in range(self.repeats)
            for fold in range(self.folds)
        ]


def with_stratified_folds(
    rows: DataFrame, plan: FoldPlan, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Add stratified ``folds`` whose sizes differ by at most one, overall and within each class.

    Each class is shuffled once and arranged in a grid with one column per fold. Each repeat
    cyclically shifts every column by a random offset, then assigns a random rotation of the folds
    to each resulting grid row. The few leftover records are assigned round-robin. All repeats
    therefore share one sort, and a record's folds are independent across repeats.

    The input is scanned twice and must have a unique key and a non-null label.
    """
    fold_exprs = []
    for repeat in range(plan.repeats):
        column_offsets = ", ".join(
            _salt(plan, "slide", repeat, column) for column in range(plan.folds)
        )
        grid_row = f"(_line + get(array({column_offsets}), _column)) % _lines"
        rotation = f"shiftright(xxhash64({_salt(plan, 'rotation', repeat)}, _turn, {grid_row}), 1)"
        round_robin_offset = f"_turn + {_salt(plan, 'turn', repeat)}"
        fold_exprs.append(
            f"_column + if(_line < _lines, {rotation}, {round_robin_offset})"
        )
    return _rank_within_class(rows, plan, key, label).select(
        *rows.columns, _assign_folds(fold_exprs, plan)
    )


def with_stable_folds(rows: DataFrame, plan: FoldPlan, key: str = KEY) -> DataFrame:
    """Add approximately balanced, hash-based ``folds`` that depend only on the key and seed."""
    salts = [_salt(plan, "stable", repeat) for repeat in range(plan.repeats)]
    return rows.select(
        "*", _assign_folds([f"xxhash64({salt}, `{key}`)" for salt in salts], plan)
    )


def with_single_fold(rows: DataFrame) -> DataFrame:
    """Add a constant ``folds`` column for data that is only used with the ``ALL_ROWS`` split."""
    return rows.withColumn("folds", F.expr("array(0S)"))


def explode_repeats(folds_df: DataFrame) -> DataFrame:
    """Explode ``folds`` into ``repeat_no`` and ``fold``, with one row per input row and repeat."""
    exploded = posexplode(col("folds").cast("array<int>")).alias("repeat_no", "fold")
    return folds_df.select("*", exploded).drop("folds")


def fold_assignment(folds_df: DataFrame) -> DataFrame:
    """Return each patient's held-out fold per repeat, so a validation run can be audited."""
    return explode_repeats(folds_df).select(KEY, "repeat_no", "fold", LABEL)


def count_training_rows(folds_df: DataFrame, plan: FoldPlan) -> DataFrame:
    """Count the training rows in each split as ``train_rows``."""
    counts_df = (
        explode_repeats(folds_df)
        .groupBy("repeat_no", col("fold").alias("source"))
        .count()
    )
    return (
        counts_df.selectExpr("*", f"explode(sequence(0, {plan.folds - 1})) as fold")
        .groupBy("repeat_no", "fold")
        .agg(F.expr("sum(if(source = fold, 0, count)) as train_rows"))
    )


def _rank_within_class(
    rows: DataFrame, plan: FoldPlan, key: str, label: str
) -> DataFrame:
    """Rank rows within each class by key hash, without shuffling a whole class to one partition.

    Equal-width hash ranges are ranked separately and offset by the sizes of the preceding ranges,
    so ranks do not depend on the partition count. Adds each row's grid position (``_line`` and
    ``_column``), the height of its class's grid (``_lines``) and the total row count of the
    preceding classes (``_turn``).
    """
    num_partitions = balanced_task_count(rows)
    hash_expr = f"shiftrightunsigned(xxhash64({_salt(plan, 'shuffle')}, `{key}`), 24)"
    hashed_df = rows.selectExpr(
        "*",
        f"{hash_expr} as _draw",
        f"int(({hash_expr} * {num_partitions}) >> 40) as _part",
    )

    # Only one count per class and partition is collected and broadcast.
    class_sizes, offsets = Counter(), []
    for label_value, partition_id, size in sorted(
        hashed_df.groupBy(label, "_part").count().collect()
    ):
        offsets.append(
            (
                label_value,
                partition_id,
                class_sizes[label_value],
                class_sizes.total() - class_sizes[label_value],
            )
        )
        class_sizes[label_value] += size
    offsets_df = create_local_dataframe(
        rows.sparkSession,
        [(*entry, class_sizes[entry[0]] // plan.folds) for entry in offsets],
        f"`{label}` int, _part int, "
        "_start bigint not null, _turn bigint not null, _lines bigint not null",
    )
    row_number_expr = (
        f"row_number() over (partition by _part, `{label}` order by _draw, `{key}`)"
    )
    return (
        hashed_df.repartitionById(num_partitions, "_part")
        .selectExpr("*", f"{row_number_expr} - 1 as _rank")
        .join(broadcast(offsets_df), [label, "_part"])
        .selectExpr(
            "*",
            f"(_start + _rank) div {plan.folds} as _line",
            f"int((_start + _rank) % {plan.folds}) as _column",
        )
    )


def _salt(plan: FoldPlan, *namespace) -> str:
    """Return a deterministic 56-bit SQL literal derived from the seed and ``namespace``."""
    digest = hashlib.blake2b(
        repr((plan.seed, *namespace)).encode(), digest_size=7
    ).digest()
    return f"{int.from_bytes(digest)}L"


def _assign_folds(fold_exprs: list[str], plan: FoldPlan) -> Column:
    folds = ", ".join(f"smallint(pmod({expr}, {plan.folds:d}))" for expr in fold_exprs)
    return F.expr(f"array({folds}) as folds")
