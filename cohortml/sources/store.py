"""Parquet table store that merges each delivery exactly once."""

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortml.runtime import run_concurrently, create_local_dataframe
from cohortml.sources.buckets import BUCKET_COLUMN, BatchKeys, write_by_bucket
from cohortml.sources.folders import Folder, Journal


@dataclass(frozen=True)
class TableSpec:
    """Schema and write mode of a table: keyed (``combine``), overwrite (``replaced``) or append.

    ``combine`` aggregates the rows of each key into one row with the same schema. It must be
    associative, since it may be applied in stages. If ``looked_up_by`` is set, the table is
    bucketed by those columns so that key lookups skip most of the data.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    replaced: bool = False
    looked_up_by: Sequence[str] = ()


class TableStore:
    """A set of tables updated atomically, one delivery at a time.

    A merge writes only the delivery's rows, to a new folder (a part) per table, then commits a
    journal entry listing the active parts. An interrupted merge is therefore invisible to readers,
    who only need the latest entry. Compaction is size-tiered: once more than ``compact_every``
    recent parts are of similar size, they are rewritten as one. This keeps both the number of
    active parts and write amplification logarithmic in the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, TableSpec],
        compact_every: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self._compact_every = compact_every
        self._journal = Journal(spark, f"{path}/journal")
        self._receipts = Folder(spark, f"{path}/receipts")

    def deliveries(self) -> list[str]:
        """Return the names of all merged deliveries, oldest first. Reads the entire journal."""
        return [
            entry["delivery"]
            for entry in self._journal.entries()
            if "delivery" in entry
        ]

    def fingerprint(self, delivery: str) -> str | None:
        """Return a delivery's recorded content fingerprint, or None if it has not been merged."""
        last_entry = self._last()
        marker = _commit_marker_name(delivery)
        if last_entry.get("delivery") == delivery:
            return last_entry["fingerprint"]
        return (
            self._receipts.read(marker).decode()
            if self._receipts.holds(marker)
            else None
        )

    def merge(
        self, delivery: str, changes: Mapping[str, DataFrame], fingerprint: str = ""
    ) -> None:
        """Apply a delivery to all tables. No-op if that delivery name has already been merged.

        Changes to a keyed table must contain one row per key.
        """
        if self.fingerprint(delivery) is not None:
            return
        retained_parts = {
            name: [] if spec.replaced else self._parts(name)
            for name, spec in self.tables.items()
        }
        self._commit(
            retained_parts, changes, delivery=delivery, fingerprint=fingerprint
        )
        candidates = {
            name: _select_parts_to_compact(self._parts(name)) for name in self.tables
        }
        self._fold(candidates, tolerated=self._compact_every)

    def read(self, name: str, keys: BatchKeys | None = None) -> DataFrame:
        """Read the current snapshot of a table, optionally filtered to the given lookup keys."""
        return self._read(name, self._parts(name), keys)

    def compact(self) -> None:
        """Compact each keyed table to one row per key, so that reads need no aggregation."""
        keyed_tables = [name for name, spec in self.tables.items() if spec.combine]
        self._fold({name: self._parts(name) for name in keyed_tables}, tolerated=1)

    def superseded(self) -> list[str]:
        """List folders the current snapshot no longer uses, for a retention policy to delete."""
        entries, paths = self._journal.entries(), []
        for name in self.tables:
            committed = {
                part["folder"]
                for entry in entries
                for part in entry["tables"].get(name, [])
            }
            unreferenced = committed - {part["folder"] for part in self._parts(name)}
            paths += [f"{self.path}/{name}/{folder}" for folder in sorted(unreferenced)]
        return paths

    def _last(self) -> dict:
        return self._journal.last() or {"tables": {}}

    def _parts(self, name: str) -> list[dict]:
        """Return the folder and size of each active part of a table, oldest first."""
        return self._last()["tables"].get(name, [])

    def _read(
        self, name: str, parts: list[dict], keys: BatchKeys | None = None
    ) -> DataFrame:
        spec = self.tables[name]
        if not parts:
            return create_local_dataframe(self.spark, [], spec.schema)
        reader = self.spark.read.schema(
            f"{spec.schema}, {BUCKET_COLUMN} int" if keys else spec.schema
        )
        df = reader.parquet(*[f"{self.path}/{name}/{part['folder']}" for part in parts])
        df = keys.rows_of(df) if keys else df
        return spec.combine(df) if spec.combine and len(parts) > 1 else df

    def _fold(self, candidates: Mapping[str, list[dict]], tolerated: int) -> None:
        """Compact each table's ``candidates``, its newest parts, if more than ``tolerated``."""
        to_compact = {
            name: parts for name, parts in candidates.items() if len(parts) > tolerated
        }
        if to_compact:
            retained_parts = {
                name: self._parts(name)[: -len(parts)]
                for name, parts in to_compact.items()
            }
            self._commit(
                retained_parts,
                {name: self._read(name, parts) for name, parts in to_compact.items()},
            )

    def _commit(
        self,
        retained_parts: Mapping[str, list],
        changes: Mapping[str, DataFrame],
        **metadata,
    ) -> None:
        new_parts = run_concurrently(
            self.spark,
            *[partial(self._write, name, changes[name]) for name in retained_parts],
        )
        parts = {
            name: [*retained_parts[name], part]
            for name, part in zip(retained_parts, new_parts)
        }
        last_entry = self._last()
        # The latest entry acts as its delivery's commit marker. Persist one before superseding it.
        if "delivery" in last_entry and not self._receipts.holds(
            _commit_marker_name(last_entry["delivery"])
        ):
            self._receipts.publish(
                _commit_marker_name(last_entry["delivery"]),
                last_entry["fingerprint"].encode(),
            )
        self._journal.append({**metadata, "tables": last_entry["tables"] | parts})

    def _write(self, name: str, df: DataFrame) -> dict:
        folder = uuid.uuid4().hex
        path = f"{self.path}/{name}/{folder}"
        if key_columns := self.tables[name].looked_up_by:
            write_by_bucket(df, key_columns, path)
        else:
            df.write.parquet(path)
        return {"folder": folder, "bytes": Folder(self.spark, path).size()}


def _select_parts_to_compact(parts: list[dict]) -> list[dict]:
    """Return the parts starting at the oldest one no larger than all newer parts combined."""
    for i, part in enumerate(parts):
        if part["bytes"] <= sum(newer_part["bytes"] for newer_part in parts[i + 1 :]):
            return parts[i:]
    return []


def _commit_marker_name(delivery: str) -> str:
    return hashlib.sha256(delivery.encode()).hexdigest()
