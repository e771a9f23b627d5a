"""Data quality checks that tell file owners what to fix. None of them modifies facts or projects."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, to_json

from lotledger import tables
from lotledger.columns import FILE_LOCATION
from lotledger.feeds.market import MAIN_SECTOR
from lotledger.feeds.spec import ControlTotalSpec, Feed, ProjectKeyMode, job_name
from lotledger.operators import cells, findings, gate, keys, totals
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.plans.audit import compare_with_stored
from lotledger.plans.dimension import read_member_keys
from lotledger.plans.judge import (
    conform_feed,
    validate_feeds,
    get_raw_rows,
    stage_feeds,
    read_dictionary,
)
from lotledger.reports.worklist import repair_states
from lotledger.session import run_concurrently
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import Inbox

FILE_VERDICTS = "file_verdicts"
PREFLIGHT_FINDINGS = "preflight_findings"
PREFLIGHT_TOTALS = "preflight_totals"
PREFLIGHT_SUMMARY = "preflight_summary"
OWNER_FINDINGS = "owner_findings"
REPAIR_STATES = "repair_states"
WORKLIST_EXPORT = "editor_worklist_export"

# Maps each preflight summary column to the kind of finding it counts.
_PREFLIGHT_COUNTS = {
    "header_faults": "header",
    "long_columns": "length",
    "duplicate_rows": "duplicate",
    "misses": "miss",
    "new_members": "new_key",
    "unknown_rows": "unknown_key",
}


def validate_and_route_files(
    feed: Feed, inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Validate the feed's files and route all their raw rows to ``accepted_rows`` or ``rejected_rows``.

    Returns one verdict per non-empty file.
    """
    job = job_name("gate", [feed])
    if not warehouse.is_done(job, run):
        with warehouse.change(job, run) as change:
            verdicts = change.append(
                FILE_VERDICTS, run.stamp(_compute_verdicts(feed, inbox, warehouse))
            )

            def append_raw_rows(table: str, files: DataFrame) -> None:
                change.append(
                    table, run.stamp(get_raw_rows(feed.rows_table, inbox, files))
                )

            run_concurrently(
                warehouse.spark,
                lambda: append_raw_rows(
                    tables.ACCEPTED_ROWS, gate.get_accepted_files(verdicts)
                ),
                lambda: append_raw_rows(
                    tables.REJECTED_ROWS, gate.rejected_files(verdicts)
                ),
            )
    return warehouse.written_by(run, FILE_VERDICTS, job)


def export_rejects(
    feed: Feed, inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Export the rows of files that fail validation as CSV, partitioned by sector and verdict.

    Cell values are unchanged, and cells outside the template are serialized into one JSON column. Overwrites the
    feed's previous ``<feed>_rejects_export`` and returns the export as read back.
    """
    rejected = gate.rejected_files(_compute_verdicts(feed, inbox, warehouse)).select(
        "file_id", "verdict"
    )
    files = inbox.files.select("file_id", "file_name", "sector", "column_names").join(
        rejected, "file_id"
    )
    rows = inbox.cells(feed.rows_table, files, inbox.columns_of(feed))
    with warehouse.change("export rejects", run) as change:
        csv_rows = rows.withColumn("other_cells", to_json("other_cells"))
        return change.export(
            f"{feed.name}_rejects_export", csv_rows, partition_by=["sector", "verdict"]
        )


def preflight(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Dry-run a load, running every check even if others fail.

    Logs the findings and each file's control totals, and returns finding counts by kind for each file. A file is
    ``ready`` if its rows have no blocking findings; header and length violations are only warnings.
    """
    job = job_name("preflight", feeds)
    if not warehouse.is_done(job, run):
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            dictionary = read_dictionary(warehouse)
            pruned_feeds = list(map(_prune_feed_for_validation, feeds))
            staged, layout_findings = run_concurrently(
                warehouse.spark,
                lambda: stage_feeds(
                    pruned_feeds,
                    inbox,
                    dictionary,
                    read_member_keys(warehouse),
                    scratch,
                ),
                lambda: change.append(
                    PREFLIGHT_FINDINGS,
                    run.stamp(_build_layout_findings(feeds, inbox, warehouse)),
                ),
            )
            metrics = (
                totals.compute_file_metrics(rows, feed.control or ControlTotalSpec())
                for feed, rows in staged.items()
            )
            findings_per_feed = (
                _build_row_findings(feed, rows) for feed, rows in staged.items()
            )
            _, row_findings = run_concurrently(
                warehouse.spark,
                lambda: change.append(PREFLIGHT_TOTALS, run.stamp(union_all(metrics))),
                lambda: change.append(
                    PREFLIGHT_FINDINGS, run.stamp(union_all(findings_per_feed))
                ),
            )
            summary = _count_findings(
                staged.values(), layout_findings.union(row_findings)
            )
            change.append(PREFLIGHT_SUMMARY, run.stamp(summary))
    return warehouse.written_by(run, PREFLIGHT_SUMMARY, job)


def report_findings(inbox: Inbox, warehouse: Warehouse, run: Run) -> DataFrame:
    """Log main-sector duplicates, blocking lookup misses, audit discrepancies and new projects, partitioned by sector.

    Returns the finding count and one example for each kind, sector and file stem.
    """
    dictionary = read_dictionary(warehouse)
    feed = MAIN_SECTOR.reduced_to(*keys.NAMING_COLUMNS, *totals.TOTALLED_COLUMNS)
    with Scratch(warehouse.spark) as scratch:
        rows = scratch.keep(
            keys.with_known_key(
                conform_feed(feed, inbox, dictionary), read_member_keys(warehouse)
            )
        )
        accepted = scratch.keep(gate.get_accepted_files(gate.validate_files(rows)))
        metrics = totals.compute_file_metrics(
            gate.filter_by_file_id(rows, gate.get_latest_files(accepted)), feed.control
        )
        discrepancies = totals.filter_discrepancies(
            compare_with_stored(metrics, accepted, feed, warehouse)
        )
        new_project_rows = keys.find_new_project_rows(
            gate.filter_by_file_id(rows, accepted)
        )
        finding_dfs = [
            findings.duplicates(rows),
            findings.misses(rows).filter("blocking"),
            findings.build_findings(
                discrepancies,
                "audit",
                "city",
                "date_key",
                "metric",
                "file_value",
                "stored_value",
            ),
            findings.build_findings(
                new_project_rows, "new_key", *keys.PROJECT_DESCRIPTION_COLUMNS
            ),
        ]
        logged_findings = warehouse.log(
            OWNER_FINDINGS, union_all(finding_dfs), run, partition_by=["sector"]
        )
    groups = logged_findings.groupBy("kind", "sector", "file_name")
    return groups.agg(count("*").alias("findings"), F.min("detail").alias("detail"))


def list_repairs(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Validate the feeds' files as a load would, and return the ``repair_states`` of the rejected files.

    Empty files are excluded. Unresolved files are exported as CSV, partitioned by editor, with one row per blocking
    finding. Both outputs overwrite the previous ones.
    """
    projects = (
        read_member_keys(warehouse)
        if any(feed.keys is ProjectKeyMode.REJECT_UNKNOWN for feed in feeds)
        else None
    )
    with Scratch(warehouse.spark) as scratch, warehouse.change(
        "list repairs", run
    ) as change:
        pruned_feeds = [feed.reduced_to() for feed in feeds]
        validation = validate_feeds(
            pruned_feeds, inbox, read_dictionary(warehouse), projects, scratch
        )
        editors = inbox.files.selectExpr("file_id", "modified_by AS editor")
        validation = replace(
            validation,
            verdicts=scratch.keep(validation.verdicts.join(editors, "file_id")),
        )
        non_empty_files = validation.verdicts.filter("verdict <> 'empty'")
        files = non_empty_files.select(
            *FILE_LOCATION, "file_name", "file_date", "feed", "verdict", "editor"
        )
        states = change.replace(REPAIR_STATES, repair_states(files, scratch))

        queued_files = states.dropna(subset="queue_place").select(
            "file_id", "editor", "queue_place", "state", "verdict"
        )
        blocking_findings = (
            validation.findings(validation.missing_values())
            .filter("blocking")
            .drop("blocking")
        )
        worklist = join_null_safe(
            blocking_findings, queued_files, "file_id", "inner"
        ).hint("rebalance", "editor")
        change.export(
            WORKLIST_EXPORT,
            worklist.sortWithinPartitions("editor", "queue_place", "row_no"),
            ["editor"],
        )
    return states


def _prune_feed_for_validation(feed: Feed) -> Feed:
    """Prune the feed to the columns required for validation, project keys and control totals."""
    control = feed.control or ControlTotalSpec()
    total_columns = totals.TOTALLED_COLUMNS if control.totals else ()
    return replace(
        feed.reduced_to(*keys.NAMING_COLUMNS, control.counted, *total_columns),
        keys=feed.keys,
    )


def _compute_verdicts(feed: Feed, inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    dictionary = read_dictionary(warehouse)
    projects = (
        read_member_keys(warehouse)
        if feed.keys is ProjectKeyMode.REJECT_UNKNOWN
        else None
    )
    return gate.validate_files(
        conform_feed(feed.reduced_to(), inbox, dictionary, projects)
    )


def _build_layout_findings(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse
) -> DataFrame:
    templates = warehouse.read(tables.TEMPLATES)
    files = inbox.files_of(*feeds)
    sheets = union_all(
        inbox.sheets(table, files)
        for table in sorted({feed.rows_table for feed in feeds})
    )
    header_mismatches = cells.header_faults(files, templates)
    overlong_columns = cells.find_overlong_columns(sheets, templates)
    return findings.build_findings(
        header_mismatches, "header", "column_no", "actual_name", "expected_name"
    ).union(
        findings.build_findings(
            overlong_columns,
            "length",
            "column_name",
            "max_length",
            "longest",
            "rows_over",
        )
    )


def _build_row_findings(feed: Feed, rows: DataFrame) -> DataFrame:
    finding_dfs = [findings.duplicates(rows), findings.misses(rows).filter("blocking")]
    if feed.keys is ProjectKeyMode.ADD_UNKNOWN:
        finding_dfs.append(findings.build_new_project_findings(rows))
    if feed.keys is ProjectKeyMode.REJECT_UNKNOWN:
        finding_dfs.append(findings.build_key_error_findings(rows))
    return union_all(finding_dfs)


def _count_findings(
    staged_dfs: Iterable[DataFrame], findings_df: DataFrame
) -> DataFrame:
    files = union_all(
        rows.select("file_id", "file_name", "feed") for rows in staged_dfs
    )
    row_counts = files.groupBy(*files.columns).agg(count("*").alias("row_count"))
    finding_counts = findings_df.groupBy("file_id").agg(
        *(
            count_if(col("kind") == kind).alias(column)
            for column, kind in _PREFLIGHT_COUNTS.items()
        ),
        (~bool_or("blocking")).alias("ready"),
    )
    return row_counts.join(finding_counts, "file_id", "left").fillna(
        {**dict.fromkeys(_PREFLIGHT_COUNTS, 0), "ready": True}
    )
