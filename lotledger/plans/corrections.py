"""Jobs that correct stored facts. To preserve history, corrections append a new version and never update in place."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lotledger import tables
from lotledger.columns import FACT_GRAIN, FILE_LOCATION, VERSION
from lotledger.feeds.corrections import KEY_CHANGES, PATCHES
from lotledger.feeds.market import MAIN_SECTOR
from lotledger.feeds.sectors import MAIN_SECTOR_NAMES
from lotledger.functions.measures import shared_measures
from lotledger.functions.parsing import to_timestamp_ntz_literal
from lotledger.operators import corrections, findings, gate
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.operators.numbering import running_totals
from lotledger.operators.skew import join_skewed
from lotledger.operators.versions import prefilter_by_file_name, filter_by_file_name
from lotledger.plans import dimension
from lotledger.plans.history import MARKET_FACT_TABLE, History, index_versions
from lotledger.plans.judge import get_raw_rows, read_dictionary, read_projects
from lotledger.plans.load import load_feeds
from lotledger.plans.watermarks import find_watermarks
from lotledger.session import run_concurrently
from lotledger.sinks.layouts import WriteLayout
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Change, Run, Warehouse
from lotledger.sources.inbox import Inbox

# The ``applied`` column is null for files that were only validated by ``check_patches``.
PATCH_VERDICTS = "patch_verdicts"


def check_patches(inbox: Inbox, warehouse: Warehouse, run: Run) -> DataFrame:
    """Validate every patch file against the stored facts, log invalid rows as findings, and return the verdicts."""
    job = "check patches"
    if not warehouse.is_done(job, run):
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            patches, _ = resolve_patch_targets(inbox.rows(PATCHES), warehouse, scratch)
            verdicts = corrections.validate_patches(patches).selectExpr(
                "*", "boolean(NULL) AS applied"
            )
            run_concurrently(
                warehouse.spark,
                lambda: change.append(PATCH_VERDICTS, run.stamp(verdicts)),
                lambda: change.append(
                    tables.FINDINGS, run.stamp(_build_patch_findings(patches))
                ),
            )
    return warehouse.written_by(run, PATCH_VERDICTS, job)


def log_patches(inbox: Inbox, warehouse: Warehouse, run: Run) -> DataFrame:
    """Append the rows of all valid patch files to the change log and return them, without modifying any facts."""
    with Scratch(warehouse.spark) as scratch:
        patches, _ = resolve_patch_targets(inbox.rows(PATCHES), warehouse, scratch)
        accepted = gate.filter_by_file_id(
            patches, gate.get_accepted_files(corrections.validate_patches(patches))
        )
        return warehouse.log(
            PATCHES.table, _build_change_log(accepted), run, PATCHES.partition_by
        )


def apply_patches(
    sectors: Sequence[str], inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Apply the valid patch files for the given sectors and return the new versions.

    Every stored file with a corrected fact gets one new version containing all its current rows; ``source_id`` links
    each row to its source row. The versions, the change log, and the rejected files with their reasons are committed
    atomically. A patch file is applied only once, so a later run cannot overwrite newer data with it. Re-saving the
    file has no effect; editing its cells makes it a new patch.
    """
    job = " ".join(["patch", *sorted(sectors)])
    if not warehouse.is_done(job, run):
        pending = _exclude_validated_files(inbox, warehouse, "applied")
        _run_patch_job(job, sectors, pending, warehouse, run, in_turn=False)
    return warehouse.written_by(run, tables.FACTS, job)


def process_backlog(inbox: Inbox, warehouse: Warehouse, run: Run) -> None:
    """Backfill main-sector files and their patches as if each had been processed on arrival.

    Each patch is validated against, and applied to, the versions that were current at its position in file order, so a
    later file with the same stem discards earlier corrections. Patches never insert or delete facts, so all files can
    be loaded first and all patches then interleaved in one batch. No file is validated twice.
    """
    pending_surveys = (
        inbox.without(warehouse.read(tables.LOAD_LOG))
        if tables.LOAD_LOG in warehouse
        else inbox
    )
    load_feeds([MAIN_SECTOR], pending_surveys, warehouse, run)
    job = "catch up on patches"
    if not warehouse.is_done(job, run):
        pending = _exclude_validated_files(inbox, warehouse, "applied IS NOT NULL")
        _run_patch_job(job, MAIN_SECTOR_NAMES, pending, warehouse, run, in_turn=True)


def resolve_key_changes(inbox: Inbox, warehouse: Warehouse, run: Run) -> DataFrame:
    """Resolve requests to rename, move or reclassify projects into an old-to-new key mapping and return it.

    The entire file is rejected if either side of any request matches no project; the findings identify which side.
    """
    job = "resolve key changes"
    if not warehouse.is_done(job, run):
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            dictionary = read_dictionary(warehouse)
            projects = warehouse.read(tables.PROJECTS)
            request_sides = scratch.keep(
                corrections.conform_key_changes(
                    inbox.rows(KEY_CHANGES), dictionary, projects
                )
            )
            issues = findings.build_key_error_findings(request_sides, "side").union(
                findings.misses(request_sides)
            )
            run_concurrently(
                warehouse.spark,
                lambda: change.append(
                    KEY_CHANGES.table,
                    run.stamp(corrections.build_key_mapping(request_sides)),
                ),
                lambda: change.append(tables.FINDINGS, run.stamp(issues)),
            )
    return warehouse.written_by(run, KEY_CHANGES.table, job)


def apply_key_changes(warehouse: Warehouse, run: Run) -> DataFrame:
    """Remap current facts to their final project key using all resolved key changes, and return the new versions.

    As with patches, each file with a remapped fact gets a complete new version. The fact inherits its new project's
    city. Cyclic key changes are ignored. A remapping that would duplicate a project on the same date is skipped and
    reported in ``findings`` as a ``collision``.
    """
    job = "apply key changes"
    if not warehouse.is_done(job, run):
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            versions = scratch.keep(
                corrections.get_patchable_versions(History(warehouse).versions())
            )
            final_keys = corrections.resolve_final_keys(
                warehouse.read(KEY_CHANGES.table), scratch
            )
            current_facts = corrections.get_facts_for_versions(
                _prefilter_facts(versions, warehouse), versions
            )
            updates = scratch.keep(
                corrections.plan_key_changes(
                    current_facts, final_keys, read_projects(warehouse)
                )
            )
            collisions = findings.build_findings(
                updates.filter("collides"), "collision", *FACT_GRAIN, "final_key"
            )
            change.append(tables.FINDINGS, run.stamp(collisions))
            valid_updates = updates.filter("NOT collides").drop(
                "sector", "final_key", "collides"
            )
            _append_versions(valid_updates, versions, warehouse, change, scratch)
        index_versions(warehouse)
    return warehouse.written_by(run, tables.FACTS, job)


def resolve_patch_targets(
    rows: DataFrame,
    warehouse: Warehouse,
    scratch: Scratch,
    backlog_run: Run | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Conform raw patch rows and resolve their target facts. Return the patches and the patchable fact versions.

    Args:
        backlog_run: the run whose files the patches are interleaved with. Patches cannot reference projects it added.
    """
    dictionary = read_dictionary(warehouse)
    all_versions = History(warehouse).versions()

    def read_patchable_data() -> tuple[DataFrame, DataFrame]:
        versions = scratch.keep(
            corrections.get_patchable_versions(
                all_versions, in_turn=backlog_run is not None
            )
        )
        return versions, _prefilter_facts(versions, warehouse)

    conformed, (versions, facts), _ = run_concurrently(
        warehouse.spark,
        lambda: scratch.keep(corrections.conform_patches(rows, dictionary)),
        read_patchable_data,
        lambda: dimension.PROJECT_KEYS.refresh(warehouse),
    )
    members = dimension.find_candidate_members(conformed, warehouse)
    members = scratch.keep(
        members.filter(~dimension.is_added_by(backlog_run.id))
        if backlog_run
        else members
    )
    patches = dimension.with_known_key(conformed, members, scratch).withColumnRenamed(
        "known_key", "project_key"
    )
    matched_facts = scratch.keep(corrections.get_facts_matching_patches(patches, facts))
    return (
        scratch.keep(corrections.with_targets(patches, matched_facts, versions)),
        versions,
    )


def _prefilter_facts(versions: DataFrame, warehouse: Warehouse) -> DataFrame:
    history = History(warehouse)
    return history.near(
        join_null_safe(history.versions(), versions, VERSION, "left_semi")
    )


def _exclude_validated_files(
    inbox: Inbox, warehouse: Warehouse, condition: str
) -> Inbox:
    return (
        inbox.without(warehouse.read(PATCH_VERDICTS).filter(condition))
        if PATCH_VERDICTS in warehouse
        else inbox
    )


def _run_patch_job(
    job: str,
    sectors: Sequence[str],
    inbox: Inbox,
    warehouse: Warehouse,
    run: Run,
    in_turn: bool,
) -> None:
    with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
        rows = inbox.rows(PATCHES.in_sectors(*sectors))
        patches, versions = resolve_patch_targets(
            rows, warehouse, scratch, run if in_turn else None
        )
        validated = corrections.validate_patches(patches).withColumn(
            "applied", col("verdict") == gate.ACCEPTED
        )
        verdicts = change.append(PATCH_VERDICTS, run.stamp(validated))
        accepted = gate.filter_by_file_id(patches, gate.get_accepted_files(verdicts))

        def write_versions() -> None:
            _append_versions(
                scratch.keep(corrections.merge_patches(accepted)),
                versions,
                warehouse,
                change,
                scratch,
            )

        def write_rejected_rows() -> None:
            rejected = get_raw_rows(
                PATCHES.rows_table, inbox, gate.rejected_files(verdicts)
            )
            change.append(tables.REJECTED_ROWS, run.stamp(rejected))

        run_concurrently(
            warehouse.spark,
            write_versions,
            write_rejected_rows,
            lambda: change.append(
                PATCHES.table,
                run.stamp(_build_change_log(accepted)),
                WriteLayout(PATCHES.partition_by),
            ),
            lambda: change.append(
                tables.FINDINGS, run.stamp(_build_patch_findings(patches))
            ),
        )
    index_versions(warehouse)


def _build_patch_findings(patches: DataFrame) -> DataFrame:
    keyed = patches.dropna(subset="project_key").select(
        "sector", "file_name", *FILE_LOCATION, "row_no", *FACT_GRAIN
    )
    duplicates = gate.find_duplicate_rows(keyed, FACT_GRAIN)
    return union_all(
        [
            findings.misses(patches),
            findings.build_key_error_findings(patches, *FACT_GRAIN),
            findings.build_findings(
                duplicates, "duplicate", *FACT_GRAIN, "last_row_no", blocking=True
            ),
        ]
    )


def _build_change_log(patches: DataFrame) -> DataFrame:
    patched_cols = corrections.get_patched_columns(patches)
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in patched_cols)
    lineage_cols = (*FILE_LOCATION, "row_no", "file_name", "file_date", "sector")
    change_log = patches.selectExpr(
        *lineage_cols, *FACT_GRAIN, *patched_cols, f"{non_null_count_sql} AS values_set"
    )
    return change_log.withColumns(shared_measures(patched_cols))


def _append_versions(
    updates: DataFrame,
    versions: DataFrame,
    warehouse: Warehouse,
    change: Change,
    scratch: Scratch,
) -> None:
    """Append a complete new version of each updated file, since it supersedes every row of the previous version.

    Each file's ids are shifted by a constant offset into an unused range, preserving row order without a sort. The new
    import time is always later than existing ones, regardless of the system clock.
    """
    affected = scratch.keep(filter_by_file_name(versions.filter("is_current"), updates))
    id_range_sizes = {"ids_so_far": expr("last_id - first_id + 1")}
    id_ranges, watermarks, facts = run_concurrently(
        scratch.spark,
        partial(running_totals, affected, ["first_id"], id_range_sizes, scratch),
        partial(find_watermarks, [tables.FACTS], warehouse, change),
        lambda: corrections.near_versions(
            prefilter_by_file_name(_prefilter_facts(affected, warehouse), updates),
            affected,
        ),
    )
    offsets = id_ranges.select(
        *VERSION,
        (col("ids_so_far") - col("last_id") + watermarks.surrogate_id).alias("_shift"),
    )
    rows = join_skewed(facts, offsets, VERSION, "inner")
    metadata_cols = {
        "source_id": col("surrogate_id"),
        "surrogate_id": col("surrogate_id") + col("_shift"),
        "import_date": to_timestamp_ntz_literal(
            max(change.run.time, watermarks.import_date + timedelta(microseconds=1))
        ),
        "run_id": lit(change.run.id),
    }
    corrected = corrections.apply_fact_changes(rows, updates).withColumns(metadata_cols)
    change.append(tables.FACTS, corrected.drop("_shift"), MARKET_FACT_TABLE.layout)
