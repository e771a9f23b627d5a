"""Load pipeline: validate files, add new projects to the dimension, then write each accepted file as a new version."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    timestamp_add,
    when,
)

from lotledger import tables
from lotledger.columns import FILE_COLUMNS, FILE_ORDER, SUPERSEDED_BY, VERSION
from lotledger.feeds.sectors import MEASURES
from lotledger.feeds.spec import Feed, ProjectKeyMode, job_name
from lotledger.functions.parsing import to_timestamp_ntz_literal
from lotledger.operators import findings, gate, keys, totals
from lotledger.operators.conform import VALIDATION_COLUMNS, mask_other_sector_measures
from lotledger.operators.joins import join_null_safe, join_files_salted, union_all
from lotledger.operators.numbering import running_totals
from lotledger.operators.versions import exclude_late_versions, prefilter_by_file_name
from lotledger.plans import dimension
from lotledger.plans.history import History, index_versions, table_of
from lotledger.plans.judge import (
    FeedValidationResult,
    export_open_misses,
    file_verdicts,
    log_metrics,
    get_raw_rows,
    stage_feeds,
    read_dictionary,
    read_projects,
)
from lotledger.plans.watermarks import Watermarks, find_watermarks
from lotledger.session import run_concurrently
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import PART, Change, Run, Warehouse, get_part_names
from lotledger.sources import listing
from lotledger.sources.inbox import Inbox

LOADED = "loaded"
# Maps conformed column names to their fact table names, where they differ.
FACT_COLUMN_MAPPING = {"city": "project_city_name", "status": "project_status"}

_ADD_MEMBERS = "add members"
_WORKING_COLUMNS = (
    *VALIDATION_COLUMNS,
    "feed",
    "name_date",
    "natural_key",
    "project_class",
    "key_fault",
    "ids_before",
)


def load_feeds(
    feeds: Sequence[Feed],
    inbox: Inbox,
    warehouse: Warehouse,
    run: Run,
    stream: str | None = None,
) -> DataFrame:
    """Load all listed files of the given feeds and return the load log: one row per file, with its verdict.

    An invalid file never fails the load or affects other files: its raw rows are quarantined in ``rejected_rows``, the
    reasons are logged to ``findings``, and its unmapped values are exported to CSV. Each accepted file becomes the
    latest version of its file stem, with files that share a stem versioned in file order, and its control metrics are
    written to ``control_log``. New projects are committed first and everything else in a single later commit, so facts
    never reference a missing project and a partially written version is never visible.

    Args:
        stream: the stream name, if this load is a micro-batch. Batches validate against the projects that existed
            before the stream started and share the ones it adds. A file that arrives after a newer file with the same
            stem is stored as a late-arriving version. This makes the result independent of how files are batched.
    """
    job = job_name("load", feeds)
    if not warehouse.is_done(job, run):
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            _LoadAttempt(feeds, inbox, warehouse, run, scratch, stream).store(change)
        index_versions(warehouse, map(table_of, feeds))
    return warehouse.written_by(run, tables.LOAD_LOG, job)


def exclude_loaded_files(inbox: Inbox, warehouse: Warehouse) -> Inbox:
    """Filter out inbox files whose current content has already been loaded, unless that load was withdrawn."""
    if tables.LOAD_LOG not in warehouse:
        return inbox
    loaded = warehouse.read(tables.LOAD_LOG).filter(col("verdict") == LOADED)
    if tables.WITHDRAWALS in warehouse:
        loaded = join_null_safe(
            loaded,
            warehouse.read(tables.WITHDRAWALS).filter("is_withdrawn"),
            VERSION,
            "left_anti",
        )
    return inbox.without(loaded)


def load_quarter(
    feeds: Sequence[Feed],
    inbox: Inbox,
    warehouse: Warehouse,
    run: Run,
    year: int,
    quarter: int,
    terms: Sequence[str],
    families: Sequence[str] = listing.FAMILIES,
) -> DataFrame:
    """Load the files selected by ``listing.files_of_quarter`` and log a finding for each term that matches no area.

    Returns the load log with each file's ``family`` and ``folder``. A family with no files gets one placeholder row
    with nulls in all other columns.
    """
    spark = warehouse.spark
    quarter_files = listing.files_of_quarter(
        inbox.files_of(*feeds), terms, year, quarter, families
    )
    with Scratch(spark) as scratch:
        load_log = load_feeds(
            feeds, inbox.with_listing(scratch.keep(quarter_files)), warehouse, run
        )
    if unmatched := listing.unmatched_terms(quarter_files, terms):
        placeholder_df = spark.range(1).selectExpr(
            "string(NULL) AS sector", "string(NULL) AS file_name"
        )
        findings_df = findings.build_findings(
            placeholder_df.withColumn("term", explode(lit(unmatched))),
            "unmatched_term",
            "term",
        )
        warehouse.log(tables.FINDINGS, findings_df, run, job="report unmatched terms")
    enriched_log = quarter_files.select("file_id", "family", "folder").join(
        load_log, "file_id"
    )
    missing_families = array_except(lit(list(families)), collect_set("family")).alias(
        "families"
    )
    return union_all(
        [
            enriched_log,
            quarter_files.agg(missing_families).select(
                explode("families").alias("family")
            ),
        ]
    )


def register_projects(
    feeds: Sequence[Feed], inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Run only the dimension step of a load and return the inserted members."""
    with Scratch(warehouse.spark) as scratch:
        return _LoadAttempt(feeds, inbox, warehouse, run, scratch).register_projects()


class _LoadAttempt:
    """State and steps for a single load attempt."""

    def __init__(
        self,
        feeds: Sequence[Feed],
        inbox: Inbox,
        warehouse: Warehouse,
        run: Run,
        scratch: Scratch,
        stream: str | None = None,
    ):
        self.feeds = feeds
        self.inbox = inbox
        self.warehouse = warehouse
        self.run = run
        self.scratch = scratch
        self.is_batch = stream is not None
        self.minting_feeds = [
            feed for feed in feeds if feed.keys is ProjectKeyMode.ADD_UNKNOWN
        ]
        # Open the transaction before reading the dimension, so that it fails if a concurrent load generates keys.
        self.member_change = warehouse.change(
            _ADD_MEMBERS, replace(run, id=stream or run.id)
        )
        self.is_own_member = dimension.is_added_by(self.member_change.run.id)

    def register_projects(self) -> DataFrame:
        watermarks = partial(self._watermarks, self.member_change)
        (validation, members), watermarks = run_concurrently(
            self.warehouse.spark, self._judge, watermarks
        )
        self._add_members(validation, members, watermarks)
        return read_projects(self.warehouse).filter(self.is_own_member)

    def store(self, change: Change) -> None:
        (validation, members), watermarks = run_concurrently(
            self.warehouse.spark, self._judge, partial(self._watermarks, change)
        )
        versions = self._versions(validation.verdicts, watermarks)

        def write_accepted_files() -> None:
            new_keys = (
                self._add_members(validation, members, watermarks)
                if self.minting_feeds
                else None
            )

            def write_feed_rows(feed: Feed) -> None:
                df = validation.rows[feed]
                if feed in self.minting_feeds:
                    df = keys.with_project_key(
                        df, new_keys, members.filter(~self.is_own_member)
                    )
                _write_feed(feed, df, validation, versions, change)

            run_concurrently(
                self.warehouse.spark,
                *(partial(write_feed_rows, feed) for feed in self.feeds),
            )

        def log_findings() -> None:
            missing_values = export_open_misses(
                validation.missing_values(), validation.verdicts, self.warehouse, change
            )
            change.append(
                tables.FINDINGS, self.run.stamp(validation.findings(missing_values))
            )

        run_concurrently(
            self.warehouse.spark,
            write_accepted_files,
            log_findings,
            lambda: change.append(
                tables.LOAD_LOG,
                _build_load_log(validation.verdicts, versions, self.run),
            ),
            lambda: change.append(
                tables.REJECTED_ROWS,
                self.run.stamp(self._rejected_rows(validation.verdicts)),
            ),
            lambda: log_metrics(validation, change),
        )

    def _judge(self) -> tuple[FeedValidationResult, DataFrame | None]:
        """Validate the feeds and return the result with the candidate dimension members for ``ADD_UNKNOWN`` feeds.

        Rows are matched against the projects that existed before the run, so a retry sees the same state as the first
        attempt. Only unmatched rows are materialized again; the rest get their keys when written to the target table.
        """
        warehouse, scratch = self.warehouse, self.scratch
        stage_task = partial(
            stage_feeds,
            self.feeds,
            self.inbox,
            read_dictionary(warehouse),
            None,
            scratch,
        )
        needs_project_keys = any(
            feed.keys is not ProjectKeyMode.NONE for feed in self.feeds
        )
        refresh_tasks = (
            [partial(dimension.PROJECT_KEYS.refresh, warehouse)]
            if needs_project_keys
            else []
        )
        staged, *_ = run_concurrently(warehouse.spark, stage_task, *refresh_tasks)

        def lookup_required_keys(df: DataFrame) -> DataFrame:
            members = dimension.find_candidate_members(df, warehouse).filter(
                ~self.is_own_member
            )
            return scratch.keep(keys.with_required_key(df, members))

        def validate() -> FeedValidationResult:
            feed_dfs = staged | {
                feed: lookup_required_keys(staged[feed])
                for feed in self.feeds
                if feed.keys is ProjectKeyMode.REJECT_UNKNOWN
            }
            return FeedValidationResult(
                feed_dfs, self._numbered(file_verdicts(feed_dfs, self.inbox))
            )

        def match_projects() -> tuple[DataFrame, dict[Feed, DataFrame]]:
            natural_keys = union_all(
                staged[feed].select("natural_key") for feed in self.minting_feeds
            )
            members = scratch.keep(
                dimension.find_candidate_members(natural_keys, warehouse)
            )
            keyed_dfs = {
                feed: self._with_known_key(staged[feed], members)
                for feed in self.minting_feeds
            }
            return members, {
                feed: scratch.keep(keys.unknown_rows(df))
                for feed, df in keyed_dfs.items()
            }

        if not self.minting_feeds:
            return validate(), None
        validation, (members, unmatched_dfs) = run_concurrently(
            warehouse.spark, validate, match_projects
        )
        return replace(validation, unknown=unmatched_dfs), members

    def _with_known_key(self, df: DataFrame, members: DataFrame) -> DataFrame:
        return keys.with_known_key(df, members.filter(~self.is_own_member))

    def _numbered(self, verdicts: DataFrame) -> DataFrame:
        """Add running totals, in file order, of the accepted files and the row IDs allocated to them."""
        accepted_flag = (col("verdict") == gate.ACCEPTED).cast("bigint")
        increments = {
            "files_so_far": accepted_flag,
            "ids_so_far": accepted_flag * col("last_row_no"),
        }
        return self.scratch.keep(
            running_totals(verdicts, FILE_ORDER, increments, self.scratch)
        )

    def _watermarks(self, change: Change) -> Watermarks:
        """Return the high watermarks of the target tables.

        Project keys in facts are included, so a new member never reuses a deleted member's key and inherits its facts.
        """
        table_names = {feed.table for feed in self.feeds} | (
            {tables.PROJECTS} if self.minting_feeds else set()
        )
        return find_watermarks(table_names, self.warehouse, change)

    def _versions(self, verdicts: DataFrame, watermarks: Watermarks) -> DataFrame:
        """Assign each accepted file a unique import timestamp, one microsecond apart, and its own row ID range."""
        base_time = to_timestamp_ntz_literal(
            max(self.run.time - timedelta(microseconds=1), watermarks.import_date)
        )
        files = gate.get_accepted_files(verdicts)
        versions = files.select(
            "file_id",
            timestamp_add("MICROSECOND", "files_so_far", base_time).alias(
                "import_date"
            ),
            (col("ids_so_far") - col("last_row_no") + watermarks.surrogate_id).alias(
                "ids_before"
            ),
        )
        if not self.is_batch or not any(
            feed.table in self.warehouse for feed in self.feeds
        ):
            return versions
        history = History(self.warehouse, map(table_of, self.feeds))
        stored = exclude_late_versions(
            prefilter_by_file_name(history.versions(), files)
        ).dropna(subset="file_id")
        candidates = stored.select(
            "file_name", "import_date", struct(*FILE_ORDER).alias("_stored")
        )
        newer_versions = files.join(candidates, "file_name").filter(
            struct(*FILE_ORDER) < col("_stored")
        )
        late_files = newer_versions.groupBy("file_id").agg(
            F.min("import_date").alias(SUPERSEDED_BY)
        )
        return self.scratch.keep(versions.join(late_files, "file_id", "left"))

    def _add_members(
        self,
        validation: FeedValidationResult,
        members: DataFrame,
        watermarks: Watermarks,
    ) -> DataFrame:
        """Insert new projects from accepted files into the dimension and commit them.

        Returns their keys, plus the keys of any ``members`` inserted by earlier attempts or batches of this run.
        """
        run = self.member_change.run
        run_members = members.filter(self.is_own_member)
        new_projects = union_all(
            keys.find_unknown_projects(validation.accepted_unknown(feed))
            for feed in self.minting_feeds
        )
        with self.member_change as change:
            if self.warehouse.is_done(_ADD_MEMBERS, run):
                new_projects = self._reuse_own_members(
                    new_projects, run_members, change
                )
            new_members = keys.create_members(
                new_projects, watermarks.project_key, self.scratch
            )
            inserted = change.append(tables.PROJECTS, run.stamp(new_members))
        return union_all(
            keys.conform_projects(df).select("natural_key", "project_key")
            for df in (run_members, inserted)
        )

    def _reuse_own_members(
        self, new_projects: DataFrame, run_members: DataFrame, change: Change
    ) -> DataFrame:
        """Exclude projects inserted by earlier batches, setting ``branded_flag`` on any now seen in a branded file."""
        existing = run_members.selectExpr(
            "natural_key", "project_key", "branded_flag AS _stored_flag", PART
        )
        lookup_df = self.scratch.keep(
            join_null_safe(new_projects, existing, "natural_key")
        )
        to_update = lookup_df.filter(
            "project_key IS NOT NULL AND branded_flag = 1 AND _stored_flag IS NULL"
        )
        if parts := get_part_names(to_update):
            flag_updates = to_update.selectExpr("project_key", "branded_flag AS _flag")
            joined_df = join_null_safe(
                self.warehouse.read(tables.PROJECTS, parts), flag_updates, "project_key"
            )
            updated_df = joined_df.withColumn(
                "branded_flag", coalesce("_flag", "branded_flag")
            )
            change.append(tables.PROJECTS, updated_df.drop("_flag"), instead_of=parts)
        return lookup_df.filter(isnull("project_key")).select(new_projects.columns)

    def _rejected_rows(self, verdicts: DataFrame) -> DataFrame:
        def read_rejected_rows(table: str) -> DataFrame:
            file_feeds = [
                name
                for feed in self.feeds
                if feed.rows_table == table
                for name in feed.file_feeds
            ]
            return get_raw_rows(
                table,
                self.inbox,
                gate.rejected_files(verdicts).filter(col("feed").isin(file_feeds)),
            )

        return union_all(
            map(read_rejected_rows, sorted({feed.rows_table for feed in self.feeds}))
        )


def _write_feed(
    feed: Feed,
    df: DataFrame,
    validation: FeedValidationResult,
    versions: DataFrame,
    change: Change,
) -> None:
    """Append the feed's accepted rows to its table. Versions are joined last to keep each file's rows co-located."""
    df = join_files_salted(mask_other_sector_measures(df, feed), versions)
    if feed.keys is ProjectKeyMode.ADD_UNKNOWN:
        # Keep the column order consistent across parts so they can be read in a single scan.
        df = df.selectExpr("* EXCEPT (project_key)", "project_key")
    if feed.table == tables.FACTS:
        df = _to_facts(df)
    output_df = df.withColumn("run_id", lit(change.run.id)).drop(*_WORKING_COLUMNS)
    written_df = change.append(feed.table, output_df, table_of(feed).layout)
    if feed.control and feed.control.read_back:
        change.append(
            tables.AUDIT_RESULTS,
            change.run.stamp(
                _audit_row_counts(feed, validation.accepted(feed), written_df)
            ),
        )


def _to_facts(df: DataFrame) -> DataFrame:
    """Map any feed's rows to the fact schema: add missing measures as nulls, add a surrogate ID and rename columns."""
    new_columns = {
        name: expr("double(NULL)") for name in MEASURES if name not in df.columns
    }
    new_columns["surrogate_id"] = col("ids_before") + col("row_no")
    return df.withColumns(new_columns).withColumnsRenamed(FACT_COLUMN_MAPPING)


def _audit_row_counts(
    feed: Feed, accepted_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    """Reconcile the source files' record counts with the rows written to the target table."""
    grain = [
        "file_id",
        "file_name",
        "sector",
        *(["city"] if feed.control.by_city else []),
        "date_key",
    ]
    grouped = written_df.withColumnRenamed(FACT_COLUMN_MAPPING["city"], "city").groupBy(
        *grain
    )
    written_counts = grouped.agg(count("*").alias("num_record"))
    return totals.compare_metrics(
        totals.compute_file_metrics(accepted_df, feed.control),
        written_counts,
        grain,
        ["num_record"],
    )


def _build_load_log(verdicts: DataFrame, versions: DataFrame, run: Run) -> DataFrame:
    is_loaded = col("verdict") == gate.ACCEPTED
    return verdicts.join(versions, "file_id", "left").select(
        *FILE_COLUMNS,
        when(is_loaded, LOADED).otherwise(col("verdict")).alias("verdict"),
        col("row_count").alias("rows_read"),
        when(is_loaded, col("row_count")).otherwise(0).alias("rows_loaded"),
        coalesce("import_date", run.import_date).alias("import_date"),
        *([SUPERSEDED_BY] if SUPERSEDED_BY in versions.columns else []),
        lit(run.id).alias("run_id"),
    )
