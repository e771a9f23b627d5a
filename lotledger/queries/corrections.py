"""Queries for fact patches and project key changes."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.columns import FACT_GRAIN
from lotledger.feeds.corrections import KEY_CHANGES, PATCH_TEXT_COLUMNS, PATCHES
from lotledger.feeds.sectors import INDUSTRIAL_PARK, MAIN_MEASURES, MAIN_SECTOR_NAMES
from lotledger.operators.corrections import (
    conform_key_changes,
    get_facts_in_patch_scope,
    resolve_final_keys,
    build_key_mapping,
)
from lotledger.plans import corrections
from lotledger.plans.history import History
from lotledger.queries.trial import Sandbox
from lotledger.reports.market import current_facts


def patch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the patch files and count their orphan rows, which match no stored fact."""
    sandbox = Sandbox(spark, data_dir)
    verdicts = corrections.check_patches(sandbox.inbox, sandbox.warehouse, sandbox.run)
    return verdicts.select("file_id", "sector", "row_count", "orphan_rows", "verdict")


def patch_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patch rows that reference an unknown project, or a date with no current fact for their project."""
    sandbox = Sandbox(spark, data_dir)
    patches, _ = corrections.resolve_patch_targets(
        sandbox.inbox.rows(PATCHES), sandbox.warehouse, sandbox.scratch
    )
    invalid_patches = patches.dropna(subset="key_fault")
    return invalid_patches.select(
        "file_id",
        "row_no",
        "file_name",
        "sector",
        "project_key",
        "date_key",
        "key_fault",
    )


def patch_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every valid correction with its source, providing an audit trail for changes to facts."""
    sandbox = Sandbox(spark, data_dir)
    return corrections.log_patches(
        sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "file_id",
        "row_no",
        "file_name",
        "file_date",
        "sector",
        "project_key",
        "date_key",
        *PATCH_TEXT_COLUMNS,
        "stock",
        "taken",
        "price",
        "values_set",
    )


def patch_main_sector_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the main-sector patches and return the new versions of the affected files."""
    sandbox = Sandbox(spark, data_dir)
    return corrections.apply_patches(
        MAIN_SECTOR_NAMES, sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "source_id",
        "file_name",
        "sector",
        "project_key",
        "date_key",
        *PATCH_TEXT_COLUMNS,
        *MAIN_MEASURES,
        "patched",
    )


def patch_park_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the industrial-park patches and return the new versions of the affected files."""
    sandbox = Sandbox(spark, data_dir)
    return corrections.apply_patches(
        [INDUSTRIAL_PARK.name], sandbox.inbox, sandbox.warehouse, sandbox.run
    ).select(
        "source_id",
        "file_name",
        "project_key",
        "date_key",
        *PATCH_TEXT_COLUMNS,
        *INDUSTRIAL_PARK.measures,
        "patched",
    )


def catch_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all main-sector files and patches in arrival order, and return the current facts with their lineage."""
    sandbox = Sandbox(spark, data_dir)
    corrections.process_backlog(sandbox.inbox, sandbox.warehouse, sandbox.run)
    return current_facts(History(sandbox.warehouse).current()).selectExpr(
        "if(file_id IS NULL, 'stored', 'file') AS origin",
        "coalesce(file_id, source_id, surrogate_id) AS source_id",
        "coalesce(row_no, 0) AS row_no",
        *("file_name", "sector"),
        "if(file_id IS NULL, project_key, known_key) AS known_key",
        *("date_key", "stock", "taken", "price"),
        "coalesce(patch_hits, 0) AS patch_hits",
    )


def current_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current facts for the cities and dates referenced by pending patches."""
    sandbox = Sandbox(spark, data_dir)
    patch_scope = (
        sandbox.conformed(PATCHES.reduced_to())
        .select("sector", "city", "date_key")
        .distinct()
    )
    return get_facts_in_patch_scope(
        current_facts(sandbox.facts), sandbox.scratch.keep(patch_scope)
    ).select(
        "surrogate_id",
        "file_name",
        "sector",
        "project_key",
        "date_key",
        "project_city_name",
        "stock",
        "taken",
        "price",
    )


def key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an old-to-new key mapping from requests to rename, move or reclassify projects."""
    sandbox = Sandbox(spark, data_dir)
    key_mapping = corrections.resolve_key_changes(
        sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return key_mapping.select(
        "file_id", "row_no", "sector", "project_key", "new_project_key"
    )


def resolve_key_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained key changes to each project's final key and flag cycles."""
    sandbox = Sandbox(spark, data_dir)
    key_changes = sandbox.scratch.keep(
        conform_key_changes(
            sandbox.inbox.rows(KEY_CHANGES), sandbox.dictionary, sandbox.projects
        )
    )
    return resolve_final_keys(build_key_mapping(key_changes), sandbox.scratch)


def apply_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the key changes, remap the facts to their final project keys, and return the new file versions."""
    sandbox = Sandbox(spark, data_dir)
    corrections.resolve_key_changes(sandbox.inbox, sandbox.warehouse, sandbox.run)
    versions = corrections.apply_key_changes(sandbox.warehouse, sandbox.run)
    return versions.select(
        "source_id", "file_name", "sector", *FACT_GRAIN, "project_city_name", "patched"
    )
