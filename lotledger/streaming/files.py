"""Streaming ingestion of files as they are added to the listing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.feeds.spec import Feed
from lotledger.plans.load import load_feeds
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import Inbox
from lotledger.streaming.batches import start_batches


def stream_loads(
    feeds: Sequence[Feed],
    listing: DataFrame,
    inbox_factory: Callable[[], Inbox],
    warehouse: Warehouse,
    name: str = "loads",
    every: str | None = None,
) -> StreamingQuery:
    """Load the files listed in a stream of ``source_files`` rows. A file's rows must be written before it is listed.

    Late files are never dropped. Regardless of arrival order, each stem's last accepted file in file order is current.

    Args:
        inbox_factory: called for every micro-batch, so that newly arrived rows are visible.
    """
    row_tables = {feed.rows_table for feed in feeds}

    def load_batch(batch: DataFrame, run: Run) -> None:
        with Scratch(warehouse.spark) as scratch:
            files = scratch.keep(batch)
            min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
            inbox = (
                inbox_factory()
                .with_listing(files)
                .within_ids(row_tables, min_id, max_id)
            )
            load_feeds(feeds, inbox, warehouse, run, stream=name)

    return start_batches(listing, name, warehouse, load_batch, every)
