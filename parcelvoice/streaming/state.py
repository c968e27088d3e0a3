"""Streaming state kept across micro-batches: deduplication state and running aggregates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelvoice.sources.warehouse import STATE, Warehouse


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task, so each task deduplicates locally first.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates()


@dataclass(frozen=True)
class StateTable:
    """State table for the stream ``name``. Each micro-batch derives its state from the previous one's.

    Writes alternate between two copies, so a replayed micro-batch reads the same input state.
    """

    warehouse: Warehouse
    name: str

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the state written by the previous micro-batch, or None for the first batch."""
        return (
            self.warehouse.read(STATE, self._copy(batch_id - 1)) if batch_id else None
        )

    def store(self, batch_id: int, df: DataFrame) -> DataFrame:
        return self.warehouse.replace(STATE, self._copy(batch_id), df)

    def _copy(self, batch_id: int) -> str:
        return f"{self.name}/summary_{batch_id % 2}"
