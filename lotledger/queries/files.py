"""File discovery and cell parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotledger.feeds.market import MAIN_SECTOR, OLD_TEMPLATE
from lotledger.functions.file_names import extension
from lotledger.operators import cells
from lotledger.operators.conform import read_fields
from lotledger.queries.trial import Sandbox
from lotledger.reports.quality import cast_with_error_counts
from lotledger.sources import listing
from lotledger.sources.uploads import open_uploads, upload_cells


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listed file's metadata from its name and folder. See ``listing.list_folder`` to build a listing."""
    return listing.describe_location(Sandbox(spark, data_dir).inbox.files).select(
        "file_id",
        "file_name",
        "feed",
        "sector",
        "area",
        "name_date",
        "extension",
        "family",
        "folder_year",
        "folder_quarter",
        "modified_at",
        "modified_by",
    )


def file_select(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("lam", "DIEN", "an", "zzz"),
    year: int = 2024,
    quarter: int = 1,
    feeds: Sequence[str] = ("OFFICE", "RETAIL", "APARTMENT"),
) -> DataFrame:
    """Return files for the given feeds and quarter whose area contains a search term, plus any unmatched terms."""
    return listing.select_files(
        Sandbox(spark, data_dir).inbox.files, terms, year, quarter, feeds
    )


def manifest_route(
    spark: SparkSession, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """Resolve each name in a semicolon-separated manifest (default: all stored names) to its folder and file.

    Names with no matching file in that folder have a null ``file_id``.
    """
    sandbox = Sandbox(spark, data_dir)
    names = (
        sandbox.facts.select("file_name").distinct()
        if manifest is None
        else listing.parse_manifest(spark, manifest)
    )
    return listing.route_names(names, sandbox.inbox.files)


def unseen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox files that have not been archived yet."""
    files = listing.unarchived_files(Sandbox(spark, data_dir).inbox.files)
    return files.select("file_id", "file_name", "folder", "modified_at")


def _scan(
    spark: SparkSession,
    data_dir: str,
    file_extension: str,
    sheet_name: str | None = None,
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    uploads = sandbox.tables["file_uploads"].filter(
        extension("base_name") == file_extension
    )
    return upload_cells(open_uploads(uploads, sandbox.scratch, sheet_name))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all CSV uploads, regardless of delimiter or encoding, plus one row per unreadable file."""
    return _scan(spark, data_dir, "csv")


def scan_workbooks(
    spark: SparkSession, data_dir: str, sheet_name: str | None = None
) -> DataFrame:
    """Return the cells of each uploaded workbook's named or first sheet, plus one row per unreadable file."""
    return _scan(spark, data_dir, "xlsx", sheet_name)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each raw header cell, or the reason it has none."""
    return cells.explain_headers(Sandbox(spark, data_dir).inbox.files)


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sheet cell with extra whitespace and placeholders removed, both with and without accents."""
    cleaned = cells.explode_cleaned_cells(
        Sandbox(spark, data_dir).inbox.sheets("sheet_rows")
    )
    return cleaned.select("file_id", "row_no", "column_no", "cleaned", "folded")


def select_geo_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract coordinates from every sheet that has them, detecting its latitude and longitude column names."""
    inbox = Sandbox(spark, data_dir).inbox
    coordinates = cells.with_coordinates(
        inbox.sheets("sheet_rows", cells.detect_coordinate_columns(inbox.files))
    )
    return coordinates.select(
        "file_id", "row_no", "lat_column", "long_column", "latitude", "longitude"
    )


def migrate_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas and prices from apartment files in either template, using the new template's column names."""
    feed = MAIN_SECTOR.in_sectors(OLD_TEMPLATE.sector).reduced_to(*OLD_TEMPLATE.moved)
    migrated = read_fields(Sandbox(spark, data_dir).inbox.rows(feed), feed)
    return migrated.select("file_id", "row_no", OLD_TEMPLATE.name, *OLD_TEMPLATE.moved)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast main-sector cells to date, integer and numeric types, and count the cast failures in each row."""
    return cast_with_error_counts(
        Sandbox(spark, data_dir).inbox.rows(MAIN_SECTOR)
    ).select(
        "file_id",
        "row_no",
        "date_key",
        "report_date",
        "report_year",
        "report_quarter",
        "launch_year",
        "latitude",
        "longtitude",
        "stock",
        "taken",
        "unreadable_cells",
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, length and cardinality of each sheet feed column, to size templates and dictionaries."""
    return cells.profile_columns(Sandbox(spark, data_dir).inbox.sheets("sheet_rows"))
