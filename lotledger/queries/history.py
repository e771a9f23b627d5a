"""Version history and integrity checks for stored facts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import versions
from lotledger.plans import repair, withdrawal
from lotledger.plans.history import FEED_FACT_TABLE, MARKET_FACT_TABLE, History
from lotledger.queries.trial import Sandbox
from lotledger.reports import balances, quality
from lotledger.reports.market import current_facts

REPORTING_TIMES = (
    datetime(2022, 1, 1),
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 6, 1),
)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current view of the warehouse: all rows from each file's latest load."""
    return current_facts(Sandbox(spark, data_dir).facts).select(
        "surrogate_id",
        "file_name",
        "import_date",
        "sector",
        "project_key",
        "date_key",
        "stock",
        "taken",
        "price",
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored load with its position in the file's version history and the time it was superseded."""
    return versions.version_history(Sandbox(spark, data_dir).facts)


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and changes from each file's latest reload."""
    return versions.last_reload_changes(Sandbox(spark, data_dir).facts)


def facts_as_of(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = REPORTING_TIMES
) -> DataFrame:
    """Return point-in-time market totals as of each given timestamp."""
    return versions.compute_totals_as_of(Sandbox(spark, data_dir).facts, times)


def double_counted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects counted more than once on a date because of renamed files or duplicate rows."""
    return quality.double_counted(Sandbox(spark, data_dir).facts)


def fact_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current facts that summaries drop or misattribute because of an invalid project or date reference."""
    sandbox = Sandbox(spark, data_dir)
    return quality.broken_links(sandbox.facts, sandbox.projects, sandbox.calendar)


def check_fact_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent stored measures: vacancy against stock, and supply or sales against the previous quarter."""
    sandbox = Sandbox(spark, data_dir)
    return balances.imbalances(sandbox.facts, sandbox.calendar)


def adopt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing facts into the warehouse and list each file's current versions from the version index."""
    sandbox = Sandbox(spark, data_dir)
    repair.adopt_history(sandbox.warehouse, sandbox.run)
    current_versions = History(
        sandbox.warehouse, [MARKET_FACT_TABLE, FEED_FACT_TABLE]
    ).current_versions()
    return current_versions.selectExpr(
        "stored_in",
        "series_feed AS feed",
        "file_name",
        "series_date AS date_key",
        "import_date",
        "row_count",
    )


def withdraw_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 5, 1),
    end: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Import the existing facts, roll back the loads in a time range, and return the withdrawn and restored rows."""
    sandbox = Sandbox(spark, data_dir)
    repair.adopt_history(sandbox.warehouse, sandbox.run)
    withdrawal.withdraw_loads(start, end, sandbox.warehouse, sandbox.run)
    return withdrawal.get_affected_rows(sandbox.warehouse, sandbox.run).selectExpr(
        "stored_in AS source",
        "coalesce(surrogate_id, record_id) AS row_id",
        "file_name",
        "import_date",
        "date_key",
        "outcome",
        "needs_reload",
    )
