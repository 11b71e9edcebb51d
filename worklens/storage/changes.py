"""A keyed merge-on-read table for streaming upserts, where only changed rows are written."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from worklens.operators.picks import keep_max_per_key
from worklens.storage.table import StagedLoad, Table

MAX_PARTS = 16


class ChangeTable:
    """A table that appends each batch's changes and deduplicates on read, keeping the greatest `order` per key.

    This avoids a full table rewrite for every batch. Parts are compacted periodically, and the oldest
    part is included only once the newer parts together are at least as large.
    """

    def __init__(
        self, table: Table, schema: StructType, key: Sequence[str], order: Sequence[str]
    ):
        self.table = table
        self.schema = schema
        self.key = key
        self.order = order
        table.create(schema)

    def read(self) -> DataFrame:
        return self._latest(self.table.read())

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows. Replaying the same batch is idempotent."""
        self.apply(self.table.stage(changes_df, self.schema), batch_id)

    def apply(self, staged_changes: StagedLoad, batch_id: int) -> None:
        """Upsert already staged rows, then compact the table if it has more than `MAX_PARTS` parts."""
        self.table.append(staged_changes, batch_id)
        version = self.table.current()
        if len(version.parts) > MAX_PARTS:
            oldest_size, *newer_sizes = [
                self.table.folder.size(part.folder) for part in version.parts
            ]
            retained_parts = version.parts[: 1 if oldest_size > sum(newer_sizes) else 0]
            compacted_df = self._latest(
                self.table.read(
                    version=replace(version, parts=version.parts[len(retained_parts) :])
                )
            )
            load = self.table.stage(compacted_df, self.schema)
            self.table.replace(
                replace(load, parts=[*retained_parts, *load.parts]), based_on=version
            )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return keep_max_per_key(rows, self.key, struct(*self.order)).select(
            *self.schema.names
        )
