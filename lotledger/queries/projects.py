"""Queries for the project dimension and its keys."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotledger.feeds.market import MAIN_SECTOR, PRODUCT_MIX
from lotledger.feeds.spec import Field
from lotledger.functions.parsing import year
from lotledger.operators import gate, keys, members
from lotledger.plans import repair
from lotledger.plans.load import register_projects
from lotledger.queries.trial import Sandbox
from lotledger.reports import amenities
from lotledger.reports.quality import list_new_project_rows

_PROJECT_KEY_FEED = MAIN_SECTOR.reduced_to(*keys.NAMING_COLUMNS)


def new_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of accepted main-sector files that would create new projects, numbered for approval."""
    sandbox = Sandbox(spark, data_dir)
    feed = replace(
        _PROJECT_KEY_FEED,
        fields=(*_PROJECT_KEY_FEED.fields, Field("launch_year", year)),
    )
    keyed_df = sandbox.scratch.keep(
        keys.with_known_key(sandbox.conformed(feed), sandbox.projects)
    )
    return list_new_project_rows(gate.accepted_rows(keyed_df), sandbox.scratch).select(
        "file_id",
        "row_no",
        "sector",
        "report_line",
        "city",
        "district",
        "sub_project_name",
        "project_class",
        "status",
        "developer",
        "date_key",
        "launch_year",
    )


def mint_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new main-sector project into the dimension once, with the attributes of its first source row."""
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    return register_projects(
        [MAIN_SECTOR], sandbox.inbox, sandbox.warehouse, sandbox.run
    ).selectExpr(
        "file_id",
        "row_no",
        "project_key",
        "sector",
        "project_name",
        "sub_project_name",
        "project_city_name AS city",
        "project_district_name AS district",
        "project_grade AS grade",
        "project_type",
        "current_status",
        "developer",
        "branded_flag",
        "latitude",
        "longtitude",
        "date_key",
    )


def attach_keys_max(
    spark: SparkSession, data_dir: str, city_contains: str = "an"
) -> DataFrame:
    """Look up each main-sector row's newest matching project in any city whose name contains ``city_contains``."""
    sandbox = Sandbox(spark, data_dir)
    matched_df = keys.with_key_across_cities(
        sandbox.conformed(_PROJECT_KEY_FEED), sandbox.projects, city_contains
    )
    return matched_df.select("file_id", "row_no", "project_key", "candidates")


def product_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown and ambiguous projects that prevent each product list from loading."""
    sandbox = Sandbox(spark, data_dir)
    keyed_df = keys.with_required_key(
        sandbox.conformed(PRODUCT_MIX.reduced_to()), sandbox.projects
    )
    key_errors_df = keyed_df.dropna(subset="key_fault")
    grouped_by_project = key_errors_df.groupBy(
        "file_id", "file_name", "sector", *keys.PROJECT_DESCRIPTION_COLUMNS, "key_fault"
    )
    return grouped_by_project.agg(count("*").alias("row_count"))


def merge_duplicate_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove empty and duplicate projects, remap their facts to the surviving keys and return the removed projects."""
    sandbox = Sandbox(spark, data_dir)
    removed_df = repair.merge_duplicate_projects(sandbox.warehouse, sandbox.run)
    return removed_df.select("project_key", "reason", "survivor_key", "fact_rows")


def cluster_misspelt_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dimension members that are likely spelling variants of the same project."""
    sandbox = Sandbox(spark, data_dir)
    return members.find_misspelling_clusters(sandbox.projects, sandbox.scratch)


def nearest_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest school and route point for each project and park, with their distances."""
    sandbox = Sandbox(spark, data_dir)
    return amenities.find_nearest_amenities(
        sandbox.projects, sandbox.inbox, sandbox.scratch
    )
