"""Dictionary maintenance jobs: find lookup misses that block files, add entries, and release quarantined files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    when,
)

from lotledger import tables
from lotledger.columns import FILE_IDENTITY
from lotledger.feeds.spec import Feed, job_name
from lotledger.functions.text import match_form
from lotledger.operators import dictionaries, gate
from lotledger.operators.joins import join_null_safe
from lotledger.plans.judge import conform_feed, export_open_misses, read_dictionary
from lotledger.session import run_concurrently
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import PART, Change, Run, Warehouse, get_part_names
from lotledger.sources.inbox import Inbox

EDIT_SHEET_EXPORT = "edit_sheet_export"
CANDIDATES = "dictionary_candidates"
RETRY_LOG = "retry_log"


def find_misses(feed: Feed, inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Return the values in the feed's files that have no match in the stored dictionaries."""
    return gate.missing_values(conform_feed(feed, inbox, read_dictionary(warehouse)))


def export_misses(
    feed: Feed, inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Export every file's unmatched values as CSV for the dictionary maintainers and return them."""
    with warehouse.change("export misses", run) as change:
        return export_open_misses(
            find_misses(feed, inbox, warehouse), inbox.files_of(feed), warehouse, change
        )


def propose_entries(
    feed: Feed, inbox: Inbox, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Append a candidate entry for each blocking value to the candidates table and return the new candidates."""
    misses = find_misses(feed.reduced_to(), inbox, warehouse)
    candidates = dictionaries.propose_entries(misses, lit(run.time.date()))
    return warehouse.log(CANDIDATES, candidates, run, job=job_name("propose", [feed]))


def add_entries(approved: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Upsert manually reviewed candidates into the dictionary. Expects the schema returned by ``propose_entries``.

    Each candidate replaces any stored entries with the same normalized spelling.
    """
    normalized = approved.withColumn("missing_value", match_form("raw_value")).dropna(
        subset="missing_value"
    )
    grouped = dictionaries.with_scope(normalized).groupBy(*dictionaries.MISS_KEY)
    updates = grouped.agg(F.max("cleaned_value").alias("cleaned_value"))
    with Scratch(warehouse.spark) as scratch, warehouse.change(
        "add entries", run
    ) as change:
        entries = warehouse.read(tables.DICTIONARY)
        change.replace(
            tables.DICTIONARY,
            dictionaries.apply_suggestions(entries, updates, run.import_date, scratch),
        )


def apply_pending_edits(
    domain: str, warehouse: Warehouse, run: Run, edit_sheet: DataFrame | None = None
) -> DataFrame:
    """Apply one domain's pending edits, overwrite the dictionary, and export a new edit sheet for the domain.

    Other domains are unchanged. Returns the domain's entries, with ``edited`` flagging those that changed.

    Args:
        edit_sheet: a completed edit sheet export. Each populated ``update_value`` is applied to its ``entry_id``.
    """
    in_domain = col("domain_name") == domain
    with warehouse.change(f"apply edits {domain}", run) as change:
        entries = warehouse.read(tables.DICTIONARY)
        domain_entries = entries.filter(in_domain)
        pending = (
            domain_entries
            if edit_sheet is None
            else dictionaries.with_pending_edits(domain_entries, edit_sheet)
        )
        updated = dictionaries.apply_edits(pending, run.import_date)
        stored = change.replace(
            tables.DICTIONARY,
            entries.filter(~in_domain).unionByName(updated.drop("edited")),
        )
        change.export(EDIT_SHEET_EXPORT, stored.filter(in_domain))
    return updated


def retry_rejects(
    feed: Feed, inbox: Inbox, warehouse: Warehouse, run: Run, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each value blocking a rejected file to the closest known spelling, and revalidate those files.

    Matches are added to the dictionary, and the rows of files with no remaining misses move from ``rejected_rows`` to
    ``accepted_rows``; the next load stores them. Returns one row per inbox file that had been rejected for dictionary
    misses.
    """
    job = job_name("retry", [feed])
    if not warehouse.is_done(job, run):
        with Scratch(warehouse.spark) as scratch, warehouse.change(job, run) as change:
            entries = warehouse.read(tables.DICTIONARY)
            rejects = warehouse.read_parts(tables.REJECTED_ROWS)
            quarantined = scratch.keep(
                inbox.own(
                    _get_quarantined_files(
                        rejects.filter(col("feed").isin(*feed.file_feeds))
                    )
                )
            )
            misses = scratch.keep(
                find_misses(
                    feed.reduced_to(), inbox.only(quarantined), warehouse
                ).filter("blocking")
            )
            suggestions = dictionaries.suggest_entries(misses, entries, max_distance)
            matches = scratch.keep(suggestions.dropna(subset="spelling"))

            def extend_dictionary() -> None:
                change.replace(
                    tables.DICTIONARY,
                    dictionaries.apply_suggestions(
                        entries, matches, run.import_date, scratch
                    ),
                )

            def release_files() -> None:
                outcomes = change.append(
                    RETRY_LOG,
                    run.stamp(
                        _build_retry_outcomes(
                            quarantined.drop("parts"), misses, matches
                        )
                    ),
                )
                _release_quarantined_files(
                    gate.filter_by_file_id(
                        quarantined, gate.get_accepted_files(outcomes)
                    ),
                    warehouse,
                    change,
                )

            run_concurrently(warehouse.spark, extend_dictionary, release_files)
    return warehouse.written_by(run, RETRY_LOG, job)


def _get_quarantined_files(rejects: DataFrame) -> DataFrame:
    """Return one row per distinct rejected file, with its latest verdict, row count and the parts that contain it."""
    return rejects.groupBy(*FILE_IDENTITY, "file_name").agg(
        max_by("verdict", "import_date").alias("verdict"),
        count_distinct("row_no").alias("rows"),
        collect_set(PART).alias("parts"),
    )


def _build_retry_outcomes(
    quarantined: DataFrame, misses: DataFrame, matches: DataFrame
) -> DataFrame:
    resolved = join_null_safe(
        dictionaries.with_scope(misses), matches, dictionaries.MISS_KEY
    )
    miss_counts = resolved.groupBy("file_id").agg(
        count("*").alias("misses_before"),
        count_if(isnull("spelling")).alias("misses_after"),
    )
    is_fully_resolved = col("misses_after") == 0
    outcome_cols = {
        "verdict": when(is_fully_resolved, gate.ACCEPTED).otherwise(col("verdict")),
        "rows_released": when(is_fully_resolved, col("rows")).otherwise(0),
    }
    retried = quarantined.filter(col("verdict") == "misses").join(
        miss_counts, "file_id", "left"
    )
    return (
        retried.fillna(0, ["misses_before", "misses_after"])
        .withColumns(outcome_cols)
        .drop("rows")
    )


def _release_quarantined_files(
    files: DataFrame, warehouse: Warehouse, change: Change
) -> None:
    """Move the given files' rows from ``rejected_rows`` to ``accepted_rows``, rewriting only the affected parts."""
    if not (parts := get_part_names(files.select(explode("parts").alias(PART)))):
        return
    rejects = warehouse.read(tables.REJECTED_ROWS, parts)
    released = files.select(*FILE_IDENTITY)
    accepted = join_null_safe(rejects, released, FILE_IDENTITY, "left_semi").withColumn(
        "verdict", lit(gate.ACCEPTED)
    )
    remaining_rejects = join_null_safe(rejects, released, FILE_IDENTITY, "left_anti")
    run_concurrently(
        warehouse.spark,
        lambda: change.append(tables.ACCEPTED_ROWS, change.run.stamp(accepted)),
        lambda: change.append(
            tables.REJECTED_ROWS, remaining_rejects, instead_of=parts
        ),
    )
