"""Index tables derived incrementally from a source table, so each source part only needs to be read once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.operators.joins import union_all
from lotledger.operators.sizing import estimate_bucket_count, known_bytes
from lotledger.sinks.layouts import WriteLayout
from lotledger.sinks.warehouse import BASE_PART, PART, Run, Warehouse


@dataclass(frozen=True)
class PartIndex:
    """An index table ``name`` that stores the result of applying ``derive`` to ``table``, sorted by ``key``.

    Reads are never stale: rows from replaced parts are filtered out, and unindexed parts are derived on the fly.
    ``refresh`` only avoids that work at read time. A base table counts as replaced when the size of its files has
    changed.

    Attributes:
        derive: receives the source rows with their ``PART`` column. It must preserve that column and process each part
            independently.
        bucketed: whether the index is also bucketed by ``key``.
        max_layers: each refresh adds a layer. At this limit, the next refresh compacts all but the first into one.
    """

    name: str
    table: str
    derive: Callable[[DataFrame], DataFrame]
    key: str
    bucketed: bool = False
    max_layers: int = 12

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the up-to-date index. The source table must exist."""
        return self._with_new_parts(
            warehouse.parts(self.name), self._new_parts(warehouse), warehouse
        )

    def refresh(self, warehouse: Warehouse) -> None:
        """Index the table's new parts. A full rewrite happens only if the index outgrows its buckets or the base changes."""
        position = warehouse.position()
        if not (new_parts := self._new_parts(warehouse)):
            return
        layers = warehouse.parts(self.name)
        layout = warehouse.layout(self.name)
        to_compact = layers[1:] if len(layers) >= self.max_layers else []
        num_buckets = (
            estimate_bucket_count(warehouse.read(self.table)) if self.bucketed else 0
        )
        if layout is None or num_buckets > 4 * layout.buckets or BASE_PART in new_parts:
            layout = WriteLayout(sort_by=[self.key], buckets=num_buckets)
            to_compact = layers
        with warehouse.change(f"refresh {self.name}", Run()) as change:
            change.append(
                self.name,
                self._with_new_parts(to_compact, new_parts, warehouse),
                layout,
                instead_of=to_compact,
            )
            change.note(f"{self.name} covers", [position, self._base_size(warehouse)])

    def _new_parts(self, warehouse: Warehouse) -> list[str]:
        position, base_size = warehouse.last_note(f"{self.name} covers") or (0, None)
        has_new_base = self._base_size(warehouse) not in (None, base_size)
        return [
            *([BASE_PART] if has_new_base else []),
            *warehouse.parts(self.table, since=position),
        ]

    def _base_size(self, warehouse: Warehouse) -> int | None:
        has_base = BASE_PART in warehouse.parts(self.table)
        return known_bytes(warehouse.base[self.table]) if has_base else None

    def _with_new_parts(
        self, layers: list[str], new_parts: list[str], warehouse: Warehouse
    ) -> DataFrame:
        indexed_parts = ", ".join(
            repr(part) for part in warehouse.parts(self.table) if part not in new_parts
        )
        stored_dfs = (
            [warehouse.read(self.name, layers).filter(f"{PART} IN ({indexed_parts})")]
            if layers and indexed_parts
            else []
        )
        return union_all(
            [
                *stored_dfs,
                *(
                    [self.derive(warehouse.read_parts(self.table, new_parts))]
                    if new_parts
                    else []
                ),
            ]
        )
