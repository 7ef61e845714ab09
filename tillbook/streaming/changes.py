"""Merge-on-read storage for large tables, so streaming write cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.sources import files
from tillbook.sources.outputs import OutputTable
from tillbook.sources.scratch import materialize, stored_bytes

# Compact once the deltas reach this fraction of the base snapshot's size, or this many writes.
COMPACTION_THRESHOLD = 0.25
FOLD_AT_WRITES = 100


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as a base snapshot plus appended deltas, which `fold` merges on read."""

    stored: OutputTable
    fold: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        df = self.stored.read()
        return self.fold(df) if len(self.stored.writes()) > 1 else df

    def add(self, changes: DataFrame, tag: str) -> None:
        """Append a batch's changes, or compact them into the table once a threshold is reached."""
        table, changes = self.stored, materialize(changes)
        base_size, *delta_sizes = [
            files.size(table.spark, path) for path in table.folders()
        ] or [0]
        total_delta_size = sum(delta_sizes) + stored_bytes(changes)
        if (
            total_delta_size < COMPACTION_THRESHOLD * base_size
            and len(delta_sizes) < FOLD_AT_WRITES
        ):
            table.append(changes, tag)
        else:
            table.advance(self.fold(table.read().unionByName(changes)), tag)
