"""Side tables: maps, shop lists, schools and case studies. Their files are loaded without validation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.functions import col, lit

from lotledger import tables
from lotledger.feeds.spec import Feed, job_name
from lotledger.operators import findings
from lotledger.operators.conform import read_fields
from lotledger.session import run_concurrently
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import Inbox


def store_side_tables(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse, run: Run
) -> None:
    """Load the rows of all the feeds' files, adding the source file and import timestamp.

    Rows are appended, or overwrite the table if the feed sets ``replaces``. All tables are committed atomically.
    Unreadable files are reported in ``findings``. To avoid data loss, an existing table is not overwritten if any of
    its files is unreadable or all of them are empty.
    """
    job = job_name("store", feeds)
    if warehouse.is_done(job, run):
        return
    with warehouse.change(job, run) as change:

        def write_feed(feed: Feed) -> None:
            rows = read_fields(inbox.rows(feed), feed)
            files = inbox.files_of(feed)
            is_overwrite = feed.replaces and feed.table in warehouse
            if (
                "error" in files.columns
                and not (unreadable := files.dropna(subset="error")).isEmpty()
            ):
                change.append(
                    tables.FINDINGS,
                    run.stamp(
                        findings.build_unusable_file_findings(unreadable, col("error"))
                    ),
                )
                if is_overwrite:
                    return
            if is_overwrite and rows.isEmpty():
                change.append(
                    tables.FINDINGS,
                    run.stamp(
                        findings.build_unusable_file_findings(
                            files, lit("It has no rows.")
                        )
                    ),
                )
                return
            write = change.replace if feed.replaces else change.append
            write(feed.table, run.stamp(rows.drop("feed", "sector", "name_date")))

        run_concurrently(
            warehouse.spark, *(partial(write_feed, feed) for feed in feeds)
        )
