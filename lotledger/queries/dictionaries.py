"""Query and maintain the lookup dictionaries and templates."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import tables
from lotledger.feeds.market import MAIN_SECTOR
from lotledger.operators import dictionaries, gate
from lotledger.plans import dictionary_upkeep, master_sheets, review
from lotledger.queries.trial import Sandbox


def dictionary_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dictionary to one entry per spelling, flagging those with conflicting duplicates."""
    return dictionaries.deduplicate_entries(
        Sandbox(spark, data_dir).tables[tables.DICTIONARY]
    )


def dictionary_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each main-sector row's district by dictionary lookup, leaving unmatched values unchanged."""
    sandbox = Sandbox(spark, data_dir)
    rows = sandbox.inbox.rows(MAIN_SECTOR).selectExpr(
        "file_id", "row_no", "project_district_name AS district"
    )
    return dictionaries.standardize_known_values(
        rows, "district", sandbox.tables[tables.DICTIONARY], "District"
    )


def dictionary_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the values in each main-sector file that have no dictionary match."""
    sandbox = Sandbox(spark, data_dir)
    misses = dictionary_upkeep.export_misses(
        MAIN_SECTOR, sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return misses.select(
        "file_id", "domain_name", "missing_value", "blocking", "row_count"
    )


def dictionary_propose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate dictionary entries from the unmatched values that block main-sector files."""
    sandbox = Sandbox(spark, data_dir)
    return dictionary_upkeep.propose_entries(
        MAIN_SECTOR, sandbox.inbox, sandbox.warehouse, sandbox.run
    )


def dictionary_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known spelling, within edit distance 2, for each value that blocks a main-sector file."""
    sandbox = Sandbox(spark, data_dir)
    misses = sandbox.scratch.keep(
        gate.missing_values(sandbox.conformed(MAIN_SECTOR.reduced_to()))
    )
    return dictionaries.suggest_entries(misses, sandbox.tables[tables.DICTIONARY]).drop(
        "scope_name"
    )


def retry_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the main-sector files, accept the suggested spellings, and release the files that then pass."""
    sandbox = Sandbox(spark, data_dir)
    review.validate_and_route_files(
        MAIN_SECTOR, sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    outcomes = dictionary_upkeep.retry_rejects(
        MAIN_SECTOR, sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return outcomes.select(
        "file_id", "misses_before", "misses_after", "verdict", "rows_released"
    )


def refresh_developer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending edits to the developer dictionary."""
    sandbox = Sandbox(spark, data_dir)
    entries = dictionary_upkeep.apply_pending_edits(
        dictionaries.DEVELOPER_DOMAIN, sandbox.warehouse, sandbox.run
    )
    return entries.select(
        "entry_id", "sector", "raw_value", "cleaned_value", "last_update", "edited"
    )


def import_dictionary_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite dictionaries that have an uploaded workbook. An imported entry's ``entry_no`` is its workbook row."""
    sandbox = Sandbox(spark, data_dir)
    return master_sheets.import_dictionaries(
        sandbox.tables["feed_uploads"], sandbox.warehouse, sandbox.run
    ).selectExpr(
        "domain_name",
        "coalesce(row_no, entry_id) AS entry_no",
        "upload_id",
        "sector",
        "raw_value",
        "cleaned_value",
        "last_update",
    )


def import_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the feeds' expected headers and maximum column lengths from the uploaded template workbooks."""
    sandbox = Sandbox(spark, data_dir)
    return master_sheets.import_templates(
        sandbox.tables["feed_uploads"], sandbox.warehouse, sandbox.run
    )
