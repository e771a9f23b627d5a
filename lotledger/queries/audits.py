"""Compute and reconcile control totals for source files and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.feeds.market import INDUSTRIAL_PARK, MAIN_SECTOR, STANDARD_FEEDS
from lotledger.functions import file_names
from lotledger.operators.totals import METRICS, compute_stored_metrics
from lotledger.plans import audit
from lotledger.queries.trial import Sandbox
from lotledger.reports import summaries
from lotledger.tables import FACTS

_COMPARED_COUNTS = (
    "file_name",
    "city",
    "date_key",
    "file_value AS file_count",
    "stored_value AS stored_count",
    "outcome",
)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each valid main-sector file's record count and totals by city and date."""
    sandbox = Sandbox(spark, data_dir)
    metrics = audit.log_control_metrics(
        [MAIN_SECTOR], sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return metrics.select(
        "file_id", "city", "date_key", "file_name", "sector", *METRICS
    )


def control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log record counts by city and date for each valid file in the feeds audited by count."""
    sandbox = Sandbox(spark, data_dir)
    count_audited_feeds = [
        feed for feed in STANDARD_FEEDS if feed.control and feed.control.counted
    ]
    metrics = audit.log_control_metrics(
        count_audited_feeds, sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return metrics.select(
        "file_id", "city", "date_key", "file_name", "feed", "num_record"
    )


def stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the current version of each stored file."""
    sandbox = Sandbox(spark, data_dir)
    return compute_stored_metrics(sandbox.facts, sandbox.calendar, MAIN_SECTOR.control)


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each control total of the main-sector files against the warehouse."""
    sandbox = Sandbox(spark, data_dir)
    return audit.audit_feeds(
        [MAIN_SECTOR], sandbox.inbox, sandbox.warehouse, sandbox.run
    )


def audit_park_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts of industrial-park files against the warehouse."""
    sandbox = Sandbox(spark, data_dir)
    return audit.audit_feeds(
        [INDUSTRIAL_PARK], sandbox.inbox, sandbox.warehouse, sandbox.run
    ).selectExpr(*_COMPARED_COUNTS)


def audit_other_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts of tenant, product, indicator, investment and works files against the warehouse."""
    sandbox = Sandbox(spark, data_dir)
    feeds = [feed for feed in STANDARD_FEEDS if feed.control and feed.table != FACTS]
    comparison = audit.audit_feeds(feeds, sandbox.inbox, sandbox.warehouse, sandbox.run)
    return comparison.withColumn("feed", file_names.feed("file_name")).selectExpr(
        "feed", *_COMPARED_COUNTS
    )


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one row per main-sector file, with its measures summed under column names common to all sectors."""
    sandbox = Sandbox(spark, data_dir)
    return audit.log_file_summaries(
        sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "file_id",
        "sector",
        "area",
        "city",
        "date_key",
        "modified_at",
        "modified_by",
        "record_count",
        *summaries.SUMMED_MEASURES
    )


def latest_audit_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary of the latest file for each sector, area and quarter."""
    sandbox = Sandbox(spark, data_dir)
    file_summaries = summaries.summarize_files(sandbox.inbox, sandbox.dictionary)
    return summaries.get_latest_submissions(file_summaries, sandbox.calendar).select(
        "sector",
        "area",
        "cal_year",
        "cal_quarter",
        "file_id",
        "city",
        "submissions",
        "record_count",
        *summaries.SUMMED_MEASURES
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's stored quarterly summary against the latest files for its areas."""
    sandbox = Sandbox(spark, data_dir)
    stored_summaries = summaries.summarize_market(
        sandbox.facts, sandbox.projects, sandbox.calendar, exactly=True
    )
    file_summaries = summaries.summarize_files(
        sandbox.inbox, sandbox.dictionary, exactly=True
    )
    return summaries.reconcile(
        stored_summaries,
        summaries.get_latest_submissions(file_summaries, sandbox.calendar),
    )
