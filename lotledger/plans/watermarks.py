"""High watermarks for IDs and the import timestamp, which new rows must exceed."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from lotledger import tables
from lotledger.operators.joins import union_all
from lotledger.sinks.warehouse import Change, Warehouse


@dataclass(frozen=True)
class Watermarks:
    import_date: datetime = datetime.min
    surrogate_id: int = 0
    project_key: int = 0


def find_watermarks(
    names: Collection[str], warehouse: Warehouse, change: Change
) -> Watermarks:
    """Return the high watermarks across the given tables, including archived and withdrawn rows.

    The watermarks are checkpointed in ``change`` so that the next job only scans data written since.
    """
    archive_tables = [tables.ARCHIVED_FACTS] if tables.FACTS in names else []
    names = sorted(
        {*names, *archive_tables, *(name + tables.WITHDRAWN_SUFFIX for name in names)}
    )
    checkpoint_key, position, watermarks = (
        " ".join(["watermarks", *names]),
        warehouse.position(),
        vars(Watermarks()),
    )
    if checkpoint := warehouse.last_note(checkpoint_key):
        last_position, watermarks = checkpoint
        watermarks = watermarks | {
            "import_date": datetime.fromisoformat(watermarks["import_date"])
        }
        dfs_to_scan = [
            rows
            for name in names
            for rows in warehouse.written_since(last_position, name)
        ]
    else:
        dfs_to_scan = [warehouse.read(name) for name in names if name in warehouse]
    if dfs_to_scan:
        rows = union_all(
            df.select(*(name for name in watermarks if name in df.columns))
            for df in dfs_to_scan
        )
        max_values = (
            rows.agg(*(F.max(name).alias(name) for name in rows.columns))
            .first()
            .asDict()
        )
        watermarks = watermarks | {
            name: max(value, watermarks[name])
            for name, value in max_values.items()
            if value is not None
        }
    change.note(
        checkpoint_key,
        [position, watermarks | {"import_date": watermarks["import_date"].isoformat()}],
    )
    return Watermarks(**watermarks)
