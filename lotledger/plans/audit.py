"""Audit jobs that reconcile control metrics between source files and the warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger import tables
from lotledger.feeds.spec import Feed, ProjectKeyMode, job_name
from lotledger.functions import file_names
from lotledger.operators import gate, totals
from lotledger.operators.joins import union_all
from lotledger.operators.versions import filter_by_file_name
from lotledger.plans.dimension import read_member_keys
from lotledger.plans.history import History
from lotledger.plans.judge import validate_feeds, log_metrics, read_dictionary
from lotledger.reports.summaries import summarize_files
from lotledger.session import run_concurrently
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import Inbox

FILE_SUMMARIES = "file_summaries"


def log_control_metrics(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Append the control metrics of every valid file to the control log and return them, without loading the files."""
    job = job_name("control", feeds)
    if not warehouse.is_done(job, run):
        dictionary = read_dictionary(warehouse)
        projects = (
            read_member_keys(warehouse)
            if any(feed.keys is ProjectKeyMode.REJECT_UNKNOWN for feed in feeds)
            else None
        )
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            log_metrics(
                validate_feeds(
                    list(map(_prune_feed_for_metrics, feeds)),
                    inbox,
                    dictionary,
                    projects,
                    scratch,
                ),
                change,
            )
    return warehouse.written_by(run, tables.CONTROL_LOG, job).drop(
        "import_date", "run_id"
    )


def log_file_summaries(inbox: Inbox, warehouse: Warehouse, run: Run) -> DataFrame:
    """Append one summary row per main-sector file to the submission tracking table and return the summaries."""
    return warehouse.log(
        FILE_SUMMARIES, summarize_files(inbox, read_dictionary(warehouse)), run
    )


def audit_feeds(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Reconcile the metrics of each file stem's latest valid file with its current stored version.

    Writes the file metrics to the control log, the comparison to ``audit_results``, and each feed's discrepancies to a
    CSV export. Returns the comparison; see ``totals.compare_metrics``.
    """
    file_metrics = log_control_metrics(feeds, inbox, warehouse, run)

    def reconcile_feed(feed: Feed) -> DataFrame:
        feed_metrics = file_metrics.filter(col("feed").isin(*feed.file_feeds))
        latest_files = gate.get_latest_files(feed_metrics)
        return compare_with_stored(
            gate.filter_by_file_id(feed_metrics, latest_files),
            latest_files,
            feed,
            warehouse,
        )

    comparisons = run_concurrently(
        warehouse.spark, *(partial(reconcile_feed, feed) for feed in feeds)
    )
    results = warehouse.log(
        tables.AUDIT_RESULTS, union_all(comparisons), run, job=job_name("audit", feeds)
    )
    with warehouse.change("export audit differences", run) as change:

        def export_discrepancies(feed: Feed) -> None:
            feed_results = results.filter(
                file_names.feed("file_name").isin(*feed.file_feeds)
            )
            change.export(
                f"{feed.name}_differences_export",
                totals.filter_discrepancies(feed_results),
            )

        run_concurrently(
            warehouse.spark, *(partial(export_discrepancies, feed) for feed in feeds)
        )
    return results


def compare_with_stored(
    file_metrics: DataFrame, files: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    """Compare a feed's file metrics with the current stored rows for the file stems in ``files``.

    Loads and row groups that do not contain those stems are skipped. Rows are aggregated before the join that selects
    the stems, so only aggregates are shuffled.
    """
    rows = History.of(feed, warehouse).near_current(files)
    stored_metrics = filter_by_file_name(
        totals.compute_stored_metrics(
            rows, warehouse.read(tables.CALENDAR), feed.control
        ),
        files,
    )
    if feed.control.totals:
        return totals.compare_metrics(
            file_metrics, stored_metrics, ["file_name", "sector", "city", "date_key"]
        )
    return totals.compare_metrics(
        file_metrics, stored_metrics, ["file_name", "city", "date_key"], ["num_record"]
    )


def _prune_feed_for_metrics(feed: Feed) -> Feed:
    """Prune the feed to the columns needed for validation and control metrics."""
    return feed.reduced_to(
        feed.control.counted, *(totals.TOTALLED_COLUMNS if feed.control.totals else ())
    )
