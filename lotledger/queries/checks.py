"""Data quality checks on submitted files."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import tables
from lotledger.columns import FILE_COLUMNS
from lotledger.feeds.market import INDUSTRIAL_PARK, MAIN_SECTOR, STANDARD_FEEDS
from lotledger.functions.parsing import date_key
from lotledger.operators import cells, gate
from lotledger.operators.joins import union_all
from lotledger.plans import review
from lotledger.queries.trial import Sandbox
from lotledger.reports import quality

_SUBMITTED_ROWS = ("survey_rows", "sheet_rows")


def file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each main-sector file and route its rows to the accepted or rejected table."""
    sandbox = Sandbox(spark, data_dir)
    verdicts = review.validate_and_route_files(
        MAIN_SECTOR, sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return verdicts.select(
        "file_id",
        "file_name",
        "sector",
        "row_count",
        "duplicate_rows",
        "miss_rows",
        "verdict",
    )


def preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by kind for the main-sector and industrial-park files without loading them."""
    sandbox = Sandbox(spark, data_dir)
    return review.preflight(
        [MAIN_SECTOR, INDUSTRIAL_PARK], sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "file_id",
        "feed",
        "row_count",
        "header_faults",
        "long_columns",
        "duplicate_rows",
        "misses",
        "new_members",
        "ready",
    )


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's duplicates, dictionary misses, audit discrepancies and new projects for its owner."""
    sandbox = Sandbox(spark, data_dir)
    return review.report_findings(sandbox.inbox, sandbox.warehouse, sandbox.run)


def editor_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected files across all feeds: those each editor must still fix, and who fixed the rest and how fast."""
    sandbox = Sandbox(spark, data_dir)
    return review.list_repairs(
        STANDARD_FEEDS, sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "file_id",
        "file_name",
        "feed",
        "verdict",
        "editor",
        "state",
        "mended_file_id",
        "mended_by",
        "seconds_to_mend",
        "queue_place",
    )


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rejected main-sector files as CSV and read back their identifying columns."""
    sandbox = Sandbox(spark, data_dir)
    return review.export_rejects(
        MAIN_SECTOR, sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "file_id",
        "row_no",
        "sector",
        "verdict",
        "date_key",
        "project_name",
        "sub_project_name",
        "project_city_name",
        "project_district_name",
        "developer",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rows in each main-sector file under each of three matching rules."""
    sandbox = Sandbox(spark, data_dir)
    return quality.find_duplicates_by_rule(
        sandbox.inbox.rows(MAIN_SECTOR), sandbox.dictionary, sandbox.scratch
    )


def enforce_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file with a date in its name, summarize mismatches between that date and the row dates."""
    inbox = Sandbox(spark, data_dir).inbox
    files = inbox.files.dropna(subset="name_date").select(*FILE_COLUMNS, "column_names")
    rows = union_all(
        inbox.cells(table, files, ["date_key"]).drop("other_cells")
        for table in _SUBMITTED_ROWS
    )
    mismatch_summary = gate.find_date_mismatches(
        rows.withColumn("row_date_key", date_key("date_key"))
    )
    return mismatch_summary.select(
        "file_id", "name_date", "row_count", "distinct_dates", "rows_changed", "warning"
    )


def template_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each file's header and its feed's template."""
    sandbox = Sandbox(spark, data_dir)
    mismatches = cells.header_faults(
        sandbox.inbox.files, sandbox.tables[tables.TEMPLATES]
    )
    return mismatches.select(
        "file_id", "column_no", "feed", "actual_name", "expected_name"
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns in each file with values exceeding the template's maximum length."""
    sandbox = Sandbox(spark, data_dir)
    sheets = union_all(sandbox.inbox.sheets(table) for table in _SUBMITTED_ROWS)
    overlong_columns = cells.find_overlong_columns(
        sheets, sandbox.tables[tables.TEMPLATES]
    )
    return overlong_columns.select(
        "file_id", "column_name", "max_length", "longest", "rows_over"
    )


def null_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main-sector rows with a missing district."""
    rows_missing_district = quality.find_rows_missing_value(
        Sandbox(spark, data_dir).inbox.rows(MAIN_SECTOR), "project_district_name"
    )
    return rows_missing_district.select(
        "file_id", "row_no", "file_name", "project_name"
    )


def submission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters for which an area has not submitted a usable main-sector file."""
    sandbox = Sandbox(spark, data_dir)
    return quality.find_submission_gaps(
        sandbox.scratch.keep(sandbox.conformed(MAIN_SECTOR.reduced_to())),
        sandbox.calendar,
    )
