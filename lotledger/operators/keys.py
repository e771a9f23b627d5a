"""Surrogate key lookup and assignment for the project dimension.

A project's natural key is its sector, name, city, district and class, normalized by ``match_form`` with nulls equal.
The dimension is insert-only and may contain duplicate natural keys; rows resolve to the member with the highest key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    contains,
    count,
    isnull,
    lit,
    min_by,
    struct,
    substring_index,
    when,
    xxhash64,
)

from lotledger.columns import FILE_COLUMNS, ROW_ORDER
from lotledger.feeds.market import BRANDED
from lotledger.feeds.sectors import SECTORS, VLTH
from lotledger.functions.text import match_form
from lotledger.operators.joins import union_all
from lotledger.operators.numbering import number_rows
from lotledger.operators.sizing import is_auto_broadcast, repartition_if_small
from lotledger.operators.skew import join_skewed
from lotledger.sinks.scratch import Scratch

PROJECTS_SCHEMA = (
    "project_key bigint, sector string, project_name string, sub_project_name string, project_city_name string, "
    "project_district_name string, project_grade string, project_type string, project_sub_type string, "
    "current_status string, developer string, branded_flag int, latitude double, longtitude double, "
    "date_key bigint, import_date timestamp_ntz"
)
# Maps conformed column names to dimension column names, where they differ.
DIMENSION_COLUMN_MAPPING = {
    "city": "project_city_name",
    "district": "project_district_name",
    "grade": "project_grade",
    "status": "current_status",
}
# Attributes copied to a new member from the first row that references it, if that row's feed has them.
_MEMBER_ATTRIBUTES = (
    "sector",
    "project_name",
    "sub_project_name",
    "city",
    "district",
    "grade",
    "project_type",
    "project_sub_type",
    "status",
    "developer",
    "latitude",
    "longtitude",
    "date_key",
    "project_phase",
    "brand",
    "phase",
    "zone",
)
# Columns that a feed must read, in addition to its blocking lookups, to identify projects.
NAMING_COLUMNS = ("sub_project_name", "grade", "project_type")
PROJECT_DESCRIPTION_COLUMNS = ("sub_project_name", "city", "district", "project_class")
_KEY_PARTS = (*PROJECT_DESCRIPTION_COLUMNS, "sector")
# ASCII unit separator, padded so that whitespace around each part collapses into it when the key is normalized.
_PART_SEPARATOR = " \x1f "


def conform_projects(projects: DataFrame) -> DataFrame:
    """Rename dimension columns to their conformed names and add each member's class and natural key.

    The output of ``member_keys`` is already conformed, so it can replace the dimension in any lookup.
    """
    if "natural_key" in projects.columns:
        return projects
    rename_map = {
        dimension_name: name
        for name, dimension_name in DIMENSION_COLUMN_MAPPING.items()
    }
    return with_natural_key(
        repartition_if_small(projects, "project_key").withColumnsRenamed(rename_map)
    )


def member_keys(projects: DataFrame) -> DataFrame:
    """Return each member's lookup columns and ``key_hash``, plus ``run_id`` and ``part`` (null if absent)."""
    lineage_cols = (
        name if name in projects.columns else f"string(NULL) AS {name}"
        for name in ("run_id", "part")
    )
    members = conform_projects(projects).selectExpr(
        "natural_key", *_KEY_PARTS, "project_key", "branded_flag", *lineage_cols
    )
    return members.withColumn("key_hash", key_hash())


def key_hash() -> Column:
    """Hash the name, city and district in ``natural_key``, for use in lookups with or without a class."""
    return xxhash64(
        substring_index(
            "natural_key", _PART_SEPARATOR.strip(" "), _KEY_PARTS.index("project_class")
        )
    )


def natural_key(without: str | None = None) -> Column:
    """Build the natural key as a single string, optionally excluding one of its parts."""
    parts = array(*(part for part in _KEY_PARTS if part != without))
    return match_form(array_join(parts, _PART_SEPARATOR, null_replacement=""))


def with_natural_key(rows: DataFrame) -> DataFrame:
    """Add ``natural_key`` and ``project_class`` (the type, sub-type or grade, depending on the sector)."""
    if "natural_key" in rows.columns:
        return rows

    def col_or_null(name: str) -> Column:
        return col(name) if name in rows.columns else lit(None).cast("string")

    project_class = col_or_null("grade")
    for name in ("project_type", "project_sub_type"):
        sectors = [
            sector.name.lower() for sector in SECTORS if sector.project_class == name
        ]
        project_class = when(col("_sector").isin(sectors), col_or_null(name)).otherwise(
            project_class
        )
    classified_df = rows.withColumn("_sector", match_form("sector")).withColumn(
        "project_class", project_class
    )
    return classified_df.withColumn("natural_key", natural_key()).drop("_sector")


def with_known_key(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the natural key and ``known_key``: the matching member's surrogate key, or null if there is no match.

    Rows from branded files match only branded members.
    """
    return _join_keys(rows, _max_per_natural_key(_get_known_keys(projects)))


def _get_known_keys(projects: DataFrame) -> DataFrame:
    branded_key = when(col("branded_flag") == 1, col("project_key")).alias(
        "_branded_key"
    )
    return conform_projects(projects).select(
        "natural_key", col("project_key").alias("known_key"), branded_key
    )


def _max_per_natural_key(keys: DataFrame) -> DataFrame:
    return keys.groupBy("natural_key").agg(
        *(F.max(name).alias(name) for name in keys.columns if name != "natural_key")
    )


def _join_keys(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    joined_df = join_skewed(with_natural_key(rows), lookup_df, "natural_key")
    if BRANDED.name in rows.columns:
        resolved_key = when(col(BRANDED.name), col("_branded_key")).otherwise(
            col("known_key")
        )
        joined_df = joined_df.withColumn("known_key", resolved_key)
    return joined_df.drop("_branded_key")


def with_required_key(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``project_key`` to product lists, which must reference existing projects.

    Villa lists have no type, so they match on the rest of the natural key. ``key_fault`` is ``unknown`` if no
    member matches, ``ambiguous`` if members of several classes match, and null otherwise.
    """
    is_villa = match_form("sector") == VLTH.name.lower()
    join_key = when(is_villa, natural_key(without="project_class")).otherwise(
        col("natural_key")
    )
    lookup_df = (
        conform_projects(projects)
        .groupBy(join_key.alias("_stated_key"))
        .agg(
            F.max("project_key").alias("project_key"),
            (F.min("natural_key") != F.max("natural_key")).alias("_ambiguous"),
        )
    )
    joined_df = join_skewed(
        with_natural_key(rows).withColumn("_stated_key", join_key),
        lookup_df,
        "_stated_key",
    )
    key_fault = when(isnull("project_key"), "unknown").when(
        col("_ambiguous"), "ambiguous"
    )
    return joined_df.withColumn("key_fault", key_fault).drop(
        "_stated_key", "_ambiguous"
    )


def with_key_across_cities(
    rows: DataFrame, projects: DataFrame, city_contains: str
) -> DataFrame:
    """Match rows to members, treating all cities whose name contains ``city_contains`` as the same city.

    This finds projects registered under a neighbouring or former city name. Adds the highest matching
    ``project_key`` and the number of ``candidates``; rows from other cities get a null key and zero candidates.
    """
    city_matches = contains(
        match_form("city"), coalesce(match_form(lit(city_contains)), lit(""))
    )
    join_key = natural_key(without="city")
    grouped_members = (
        conform_projects(projects).filter(city_matches).groupBy(join_key.alias("_key"))
    )
    lookup_df = grouped_members.agg(
        F.max("project_key").alias("project_key"), count("*").alias("candidates")
    )
    joined_df = join_skewed(
        with_natural_key(rows).withColumns({"_key": join_key, "_fits": city_matches}),
        lookup_df,
        "_key",
    )
    result_cols = {
        "project_key": when(col("_fits"), col("project_key")),
        "candidates": coalesce(when(col("_fits"), col("candidates")), lit(0)),
    }
    return joined_df.withColumns(result_cols).drop("_key", "_fits")


def find_new_project_rows(rows: DataFrame) -> DataFrame:
    """Return unmatched rows that have a complete project description, for manual review."""
    return rows.filter(isnull("known_key")).dropna(subset=PROJECT_DESCRIPTION_COLUMNS)


def unknown_rows(rows: DataFrame) -> DataFrame:
    """Return rows with no matching member, keeping only their source location and project columns."""
    required_cols = {
        *FILE_COLUMNS,
        "row_no",
        *_MEMBER_ATTRIBUTES,
        *_KEY_PARTS,
        BRANDED.name,
        "natural_key",
        "known_key",
    }
    return rows.filter(isnull("known_key")).select(
        *(name for name in rows.columns if name in required_cols)
    )


def find_unknown_projects(rows: DataFrame) -> DataFrame:
    """Return one row per unmatched natural key, with the attributes of its first row in file order."""
    attributes = struct(
        *ROW_ORDER, *(name for name in _MEMBER_ATTRIBUTES if name in rows.columns)
    )
    is_branded = col(BRANDED.name) if BRANDED.name in rows.columns else lit(False)
    return (
        rows.filter(isnull("known_key"))
        .groupBy("natural_key")
        .agg(
            min_by(attributes, struct(*ROW_ORDER)).alias("first"),
            F.max(when(is_branded, 1)).alias("branded_flag"),
        )
        .select("natural_key", "first.*", "branded_flag")
    )


def create_members(
    unknown_projects: DataFrame, max_key: int, scratch: Scratch
) -> DataFrame:
    """Build dimension rows from ``find_unknown_projects`` output, with keys following ``max_key`` in first-seen order.

    Key assignment is deterministic, so a retry produces the same keys.
    """
    numbered_df = number_rows(
        unknown_projects.drop("natural_key"), "project_key", ROW_ORDER, scratch
    )
    return numbered_df.withColumn(
        "project_key", col("project_key") + max_key
    ).withColumnsRenamed(DIMENSION_COLUMN_MAPPING)


def with_project_key(
    rows: DataFrame, new_members: DataFrame, projects: DataFrame | None = None
) -> DataFrame:
    """Add ``project_key``: the row's ``known_key``, falling back to the key newly assigned to its natural key.

    Args:
        projects: existing members to look up ``known_key`` in, if ``rows`` lacks that column. If they are too large to
            broadcast, a single join fetches both keys so that ``rows`` is shuffled at most once.
    """
    new_keys = conform_projects(new_members).select("natural_key", "project_key")
    if projects is None:
        joined_df = join_skewed(rows, new_keys, "natural_key")
    elif is_auto_broadcast(
        _max_per_natural_key(known_keys := _get_known_keys(projects))
    ):
        joined_df = join_skewed(
            _join_keys(rows, _max_per_natural_key(known_keys)), new_keys, "natural_key"
        )
    else:
        joined_df = _join_keys(
            rows, _max_per_natural_key(union_all([known_keys, new_keys]))
        )
    return joined_df.withColumn("project_key", coalesce("known_key", "project_key"))
