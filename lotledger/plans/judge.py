"""Validation phase of a load: conform each feed's rows and assign a verdict to every listed file."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, isnull, lit, when

from lotledger import tables
from lotledger.columns import FILE_COLUMNS
from lotledger.feeds.spec import Feed, ProjectKeyMode
from lotledger.operators import findings, gate, keys, totals
from lotledger.operators.conform import VALIDATION_COLUMNS, conform
from lotledger.operators.dictionaries import Dictionary
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.session import run_concurrently
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import PART, Change, Warehouse, get_part_names
from lotledger.sources.inbox import Inbox

# When at least this many feeds share a source table, sorting it by feed once is cheaper than a full scan per feed.
_FEED_SORT_THRESHOLD = 3


@dataclass(frozen=True)
class FeedValidationResult:
    """Conformed rows per feed, including those of rejected files, and one validation verdict per listed file.

    Attributes:
        unknown: precomputed ``keys.unknown_rows`` for feeds whose ``rows`` omit ``known_key``, a column that file
            validation does not need.
    """

    rows: Mapping[Feed, DataFrame]
    verdicts: DataFrame
    unknown: Mapping[Feed, DataFrame] = field(default_factory=dict)

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the rows from the feed's accepted files."""
        return gate.filter_by_file_id(
            self.rows[feed], gate.get_accepted_files(self.verdicts)
        )

    def accepted_unknown(self, feed: Feed) -> DataFrame:
        """Return the rows from the feed's accepted files that match no known project (see ``keys.unknown_rows``)."""
        unmatched_df = (
            self.unknown[feed]
            if feed in self.unknown
            else keys.unknown_rows(self.rows[feed])
        )
        return gate.filter_by_file_id(
            unmatched_df, gate.get_accepted_files(self.verdicts)
        )

    def control_figures(self) -> DataFrame | None:
        """Return control metrics for the accepted files, or None if no feed defines any."""
        metrics = [
            totals.compute_file_metrics(df, feed.control)
            for feed, df in self.rows.items()
            if feed.control
        ]
        return (
            gate.filter_by_file_id(
                union_all(metrics), gate.get_accepted_files(self.verdicts)
            )
            if metrics
            else None
        )

    def missing_values(self) -> DataFrame:
        """Return the values in each file that have no dictionary entry."""
        return gate.missing_values(_select_validation_columns(self.rows))

    def findings(self, missing_values: DataFrame) -> DataFrame:
        """Return all rejection reasons and warnings for accepted files, using the precomputed ``missing_values``."""
        validation_df = _select_validation_columns(self.rows)
        bad_name_files = self.verdicts.filter(col("verdict") == "bad_name")
        finding_dfs = [
            findings.missing_values(missing_values),
            findings.build_findings(
                bad_name_files, "bad_name", "name_date", blocking=True
            ),
        ]
        if "error" in self.verdicts.columns:
            finding_dfs.append(
                findings.build_unusable_file_findings(
                    self.verdicts.dropna(subset="error"), col("error")
                )
            )
        if any(feed.duplicate_key for feed in self.rows):
            finding_dfs.append(
                findings.duplicates(
                    gate.filter_by_file_id(
                        validation_df, self.verdicts.filter("duplicate_rows > 0")
                    )
                )
            )
        for feed, df in self.rows.items():
            if feed.dated_by_name:
                finding_dfs.append(findings.build_date_mismatch_findings(df))
            if feed.keys is ProjectKeyMode.ADD_UNKNOWN:
                finding_dfs.append(
                    findings.build_new_project_findings(self.accepted_unknown(feed))
                )
            if feed.keys is ProjectKeyMode.REJECT_UNKNOWN:
                finding_dfs.append(findings.build_key_error_findings(df))
        return union_all(finding_dfs)


def read_dictionary(warehouse: Warehouse) -> Dictionary:
    """Read the dictionary table and wrap it for lookups."""
    return Dictionary(warehouse.read(tables.DICTIONARY))


def read_projects(warehouse: Warehouse) -> DataFrame:
    """Read the project dimension (empty before the first load). ``run_id`` is the run that inserted each member."""
    projects = warehouse.read_or_empty(tables.PROJECTS, keys.PROJECTS_SCHEMA)
    return (
        projects
        if "run_id" in projects.columns
        else projects.selectExpr("*", "string(NULL) AS run_id")
    )


def conform_feed(
    feed: Feed, inbox: Inbox, dictionary: Dictionary, projects: DataFrame | None = None
) -> DataFrame:
    """Conform the rows from all of the feed's files, looking up project keys in ``projects`` if provided."""
    df = conform(inbox.rows(feed), feed, dictionary)
    if feed.keys is ProjectKeyMode.NONE:
        return df
    if projects is None:
        return keys.with_natural_key(df)
    lookup_keys = (
        keys.with_known_key
        if feed.keys is ProjectKeyMode.ADD_UNKNOWN
        else keys.with_required_key
    )
    return lookup_keys(df, projects)


def stage_feeds(
    feeds: Sequence[Feed],
    inbox: Inbox,
    dictionary: Dictionary,
    projects: DataFrame | None,
    scratch: Scratch,
) -> dict[Feed, DataFrame]:
    """Conform each feed once and materialize it in scratch space, so later steps read only the columns they need."""

    def stage_feed(feed: Feed, source: Inbox) -> DataFrame:
        return scratch.keep(conform_feed(feed, source, dictionary, projects))

    def stage_table_feeds(table: str) -> dict[Feed, DataFrame]:
        table_feeds = [feed for feed in feeds if feed.rows_table == table]
        source = (
            inbox.sorted_by_feed(table, table_feeds, scratch)
            if len(table_feeds) >= _FEED_SORT_THRESHOLD
            else inbox
        )
        staged_dfs = run_concurrently(
            scratch.spark, *(partial(stage_feed, feed, source) for feed in table_feeds)
        )
        return dict(zip(table_feeds, staged_dfs, strict=True))

    source_tables = {feed.rows_table for feed in feeds}
    staged = ChainMap(
        *run_concurrently(
            scratch.spark,
            *(partial(stage_table_feeds, table) for table in source_tables),
        )
    )
    return {feed: staged[feed] for feed in feeds}


def validate_feeds(
    feeds: Sequence[Feed],
    inbox: Inbox,
    dictionary: Dictionary,
    projects: DataFrame | None,
    scratch: Scratch,
) -> FeedValidationResult:
    """Stage the feeds and validate every listed file."""
    feed_dfs = stage_feeds(feeds, inbox, dictionary, projects, scratch)
    return FeedValidationResult(feed_dfs, file_verdicts(feed_dfs, inbox))


def file_verdicts(feed_dfs: Mapping[Feed, DataFrame], inbox: Inbox) -> DataFrame:
    """Return one row per listed file of the staged feeds, with its ``verdict`` and validation error counts.

    Three verdicts take precedence over those from ``gate.validate_files``: ``unreadable`` if the listing has an
    ``error`` for the file, ``empty`` if it has no rows, and ``bad_name`` if its name lacks the date or sector that its
    feed requires.
    """
    feeds = list(feed_dfs)
    file_results = gate.validate_files(
        _select_validation_columns(feed_dfs), ["file_id"]
    )
    count_cols = file_results.drop("file_id", "verdict").columns
    error_cols = [name for name in inbox.files.columns if name == "error"]
    verdict = (
        when(isnotnull("error") if error_cols else lit(False), "unreadable")
        .when(isnull("verdict"), "empty")
        .when(_has_invalid_name(feeds), "bad_name")
        .otherwise(col("verdict"))
    )
    listed_files = inbox.files_of(*feeds).join(file_results, "file_id", "left")
    verdicts = listed_files.select(
        *FILE_COLUMNS, *count_cols, *error_cols, verdict.alias("verdict")
    )
    return verdicts.fillna(0, subset=count_cols)


def log_metrics(validation: FeedValidationResult, change: Change) -> None:
    """Log the accepted files' control metrics, if any, and append a finding for each total that overflows."""
    if (metrics := validation.control_figures()) is None:
        return
    logged_metrics = change.append(tables.CONTROL_LOG, change.run.stamp(metrics))
    has_totals = any(feed.control and feed.control.totals for feed in validation.rows)
    if (
        has_totals
        and not (
            overflows := findings.build_overflow_findings(logged_metrics)
        ).isEmpty()
    ):
        change.append(tables.FINDINGS, change.run.stamp(overflows))


def export_open_misses(
    missing_values: DataFrame, files: DataFrame, warehouse: Warehouse, change: Change
) -> DataFrame:
    """Refresh the export of unmapped values for the file stems in ``files`` and return the entries for those stems.

    Values for other stems remain in the export until they have a dictionary entry. To keep writes incremental, an
    existing part is rewritten only if an entry is removed from it, and empty parts are dropped.
    """
    new_misses = missing_values.withColumn("run_id", lit(change.run.id))
    if tables.MISSES_EXPORT not in warehouse:
        return change.export(tables.MISSES_EXPORT, new_misses)
    stems = files.select("file_name").distinct()
    existing = warehouse.read_parts(tables.MISSES_EXPORT)
    unresolved = read_dictionary(warehouse).still_missing(
        join_null_safe(existing, stems, "file_name", "left_anti")
    )
    unchanged_parts = get_part_names(
        existing.groupBy(PART).count().intersect(unresolved.groupBy(PART).count())
    )
    changed_parts = sorted(
        {*warehouse.parts(tables.MISSES_EXPORT)} - {*unchanged_parts}
    )
    entries = union_all(
        [new_misses, unresolved.filter(col(PART).isin(changed_parts)).drop(PART)]
    )
    return join_null_safe(
        change.extend_export(tables.MISSES_EXPORT, entries, changed_parts),
        stems,
        "file_name",
        "left_semi",
    )


def get_raw_rows(table: str, inbox: Inbox, verdicts: DataFrame) -> DataFrame:
    """Return the raw rows of the files in ``verdicts`` as ``cells`` with a space-separated ``header``."""
    # Reading headers is expensive, so filter to the requested files first.
    listed_files = inbox.only(verdicts).files.select(*FILE_COLUMNS, "column_names")
    files = listed_files.join(verdicts.select("file_id", "verdict"), "file_id")
    header = array_join("column_names", " ", null_replacement="-")
    return inbox.sheets(table, files).withColumn("header", header).drop("column_names")


def _has_invalid_name(feeds: Sequence[Feed]) -> Column:
    is_invalid = lit(False)
    for feed in feeds:
        if feed.dated_by_name:
            is_invalid |= col("feed").isin(*feed.file_feeds) & isnull("name_date")
        if feed.required_sectors:
            has_invalid_sector = isnull("sector") | ~col("sector").isin(
                *feed.required_sectors
            )
            is_invalid |= col("feed").isin(*feed.file_feeds) & has_invalid_sector
    return is_invalid


def _select_validation_columns(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds' common validation columns so that all files can be validated in a single pass."""
    common_cols = (*FILE_COLUMNS, "row_no", *VALIDATION_COLUMNS, "key_fault")
    return union_all(
        df.select(*(name for name in common_cols if name in df.columns))
        for df in feed_dfs.values()
    )
