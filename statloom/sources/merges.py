"""Merge-on-read warehouse tables, whose write cost is proportional to the batch size.

A merge deduplicates its batch by key and appends it, without reading or rewriting existing data.
Reads return the latest row for each key. To keep reads fast, the last ``FAN_IN`` writes are
compacted into one, ``FAN_IN`` compacted writes into a larger one, and so on. Each row is therefore
rewritten once every time the number of merges grows by a factor of ``FAN_IN``.

Merges are idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.revisions import keep_latest
from statloom.operators.skew import equi_join
from statloom.session import MERGE_BUCKETS, get_setting
from statloom.sources.warehouse import LATEST_BY, Warehouse

FAN_IN = 8
REVISION = "revision"
"""The ordering column for tables written with ``overwrite``."""


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with one row per key and three merge strategies. Null keys are allowed."""

    name: str
    keys: tuple[str, ...]
    bucket_by: str
    """SQL expressions over the key columns, hashed to assign each row to a partition."""
    order: tuple[str, ...] = ()
    """The ordering columns that ``upsert`` uses to select the latest row for each key."""

    def upsert(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        """Upsert the batch, keeping the latest row per key across existing and incoming rows."""
        self._append(
            warehouse, keep_latest(batch_df, self.keys, self.order), self.order
        )

    def overwrite(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        """Overwrite the existing rows for the batch's keys. The batch must have one row per key."""
        versioned_df = batch_df.withColumn(
            REVISION, F.lit(self.n_merges(warehouse) + 1)
        )
        self._append(warehouse, versioned_df, (REVISION,))

    def append_new(
        self,
        warehouse: Warehouse,
        keys_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Insert the keys that aren't in the table yet, using ``enrich`` to build the full rows."""
        existing_df = self.stored_beside(warehouse, enrich(keys_df)).select(*self.keys)
        new_df = equi_join(
            keys_df.distinct(), existing_df, self.keys, "left_anti", nulls_match=True
        )
        self._append(warehouse, enrich(new_df), order=())

    def stored_beside(self, warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows from the buckets that the batch's keys hash to."""
        if not warehouse.has(self.name):
            return batch_df.limit(0)
        affected_buckets = batch_df.select(self._bucket(warehouse)).distinct().collect()
        return warehouse.read(
            self.name, partitions=[bucket for (bucket,) in affected_buckets]
        )

    def n_merges(self, warehouse: Warehouse) -> int:
        """Return the number of batches merged into the table."""
        return warehouse.notes(self.name).get("n_merges", 0)

    def _append(
        self, warehouse: Warehouse, df: DataFrame, order: tuple[str, ...]
    ) -> None:
        n_merges = self.n_merges(warehouse) + 1
        bucket = self._bucket(warehouse)
        metadata = {"n_merges": n_merges, "n_buckets": self._n_buckets(warehouse)}
        if order:
            metadata[LATEST_BY] = [self.keys, order]
        warehouse.write_partitions(self.name, df, bucket, append=True, notes=metadata)

        n_to_compact = 1
        while n_merges % FAN_IN == 0:
            n_merges = n_merges // FAN_IN
            n_to_compact = n_to_compact + FAN_IN - 1
        if len(write_ids := warehouse.writes(self.name)[-n_to_compact:]) > 1:
            compacted_df = warehouse.read(self.name, writes=write_ids)
            warehouse.write_partitions(
                self.name, compacted_df, bucket, append=True, superseding=write_ids
            )

    def _n_buckets(self, warehouse: Warehouse) -> int:
        stored_n_buckets = warehouse.notes(self.name).get("n_buckets")
        return stored_n_buckets or get_setting(warehouse.spark, MERGE_BUCKETS)

    def _bucket(self, warehouse: Warehouse) -> Column:
        return F.expr(f"pmod(xxhash64({self.bucket_by}), {self._n_buckets(warehouse)})")
