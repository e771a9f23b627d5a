"""Incrementally maintain the current totals for each stored file."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotledger.operators import merging
from lotledger.sinks.summaries import SummaryTable
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.streaming.batches import start_batches

CURRENT_TOTALS = SummaryTable("current_totals", merging.combine_file_totals)


def stream_totals(
    facts: DataFrame,
    warehouse: Warehouse,
    name: str = "totals",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of fact rows into ``CURRENT_TOTALS``, one row per file.

    Rows may arrive out of order and a version may span micro-batches. A newer version replaces a file's totals, and a
    late row from an older version is only counted as superseded.
    """

    def upsert_batch(batch: DataFrame, run: Run) -> None:
        if warehouse.is_done(name, run):
            return
        with warehouse.change(name, run) as change:
            CURRENT_TOTALS.upsert(merging.to_file_totals(batch), warehouse, change)

    return start_batches(facts, name, warehouse, upsert_batch, every)
