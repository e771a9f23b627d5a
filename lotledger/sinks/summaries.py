"""Summary tables that support cheap incremental upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.sinks.warehouse import Change, Warehouse


@dataclass(frozen=True)
class SummaryTable:
    """A table with one row per key, stored as layers that are merged on read.

    Attributes:
        combine: reduces summary rows to one per key. The result must not depend on how they were pre-aggregated.
        max_layers: at this limit, the next upsert compacts all layers into one.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    max_layers: int = 64

    def read(self, warehouse: Warehouse) -> DataFrame:
        stored_df = warehouse.read(self.name)
        return (
            stored_df
            if len(warehouse.folders(self.name)) == 1
            else self.combine(stored_df)
        )

    def upsert(self, updates: DataFrame, warehouse: Warehouse, change: Change) -> None:
        """Upsert summary rows. Unless compaction is due, only the affected keys are written and no stored data is read."""
        if len(warehouse.folders(self.name)) < self.max_layers:
            change.append(self.name, self.combine(updates))
        else:
            change.replace(
                self.name, self.combine(warehouse.read(self.name).unionByName(updates))
            )
