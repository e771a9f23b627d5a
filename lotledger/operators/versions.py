"""Operators for reading append-only tables in which each load of a file creates a version.

A version is the set of rows sharing ``file_name`` and ``import_date``; a file's latest version is current. Versions are
always selected from a small aggregate and joined back, never ranked row by row, because the data can be heavily skewed
towards one file.

A *late* version is one that a stream wrote after a newer file with the same stem. It keeps its actual import time, and
``SUPERSEDED_BY`` determines its position in the stem's history.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from lotledger.columns import FACT_GRAIN, FILE_ORDER, SUPERSEDED_BY, VERSION
from lotledger.feeds.sectors import MEASURES
from lotledger.functions.measures import shared_measures
from lotledger.functions.parsing import to_timestamp_ntz_literal
from lotledger.operators.joins import join_null_safe
from lotledger.operators.skew import join_skewed

# Maximum number of file stems to push down to a scan as an IN filter.
MAX_NAMED_STEMS = 512

_COMPARED_COLUMNS = ("project_city_name", "project_status", "form", *MEASURES)
_OPTIONAL_COLUMNS = {
    **dict.fromkeys((SUPERSEDED_BY, "file_date"), "timestamp_ntz"),
    **dict.fromkeys(("file_id", "surrogate_id"), "bigint"),
}


def current_rows(rows: DataFrame, per: Sequence[str] = ("file_name",)) -> DataFrame:
    """Return all rows of the latest version per file, or per file and any additional ``per`` columns.

    Apply filters on other columns after this call; filtering first can return rows from superseded versions. Rows are
    shuffled only if there are too many file names to broadcast. If the input already has an ``is_current`` column, as
    the output of ``History.current`` does, that flag is used without being recomputed.
    """
    if "is_current" in rows.columns:
        return rows.filter("is_current").drop("is_current")
    latest_versions = _get_latest_import_dates(rows, per)
    return join_skewed(rows, latest_versions, latest_versions.columns, "left_semi")


def describe_versions(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize each version by ``group_cols``: source file (if known), row count and surrogate id range."""
    defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in rows.columns
    }
    file_date = when(isnotnull("file_id"), col("file_date")).alias("file_date")
    return (
        rows.withColumns(defaults)
        .groupBy(
            *dict.fromkeys([*group_cols, *VERSION]), SUPERSEDED_BY, "file_id", file_date
        )
        .agg(
            count("*").alias("row_count"),
            F.min("surrogate_id").alias("first_id"),
            F.max("surrogate_id").alias("last_id"),
        )
    )


def get_current_metrics(
    metrics: DataFrame, per: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Filter per-version metrics to the current versions. The input must already exclude late versions."""
    return join_null_safe(
        metrics,
        _get_latest_import_dates(metrics, per),
        [*per, "import_date"],
        "left_semi",
    )


def exclude_late_versions(rows: DataFrame) -> DataFrame:
    """Filter out rows that belong to late versions."""
    return rows.filter(isnull(SUPERSEDED_BY)) if SUPERSEDED_BY in rows.columns else rows


def history_order(rows: DataFrame) -> Column:
    """Return the sort key for a file stem's versions: by ``time``, with late versions first on ties, in file order."""
    if SUPERSEDED_BY not in rows.columns:
        return expr("struct(import_date AS time, true AS on_time)")
    tiebreak_sql = f"if({SUPERSEDED_BY} IS NULL, NULL, struct({', '.join(FILE_ORDER)}, import_date)) AS among_late"
    time_sql = f"coalesce({SUPERSEDED_BY}, import_date) AS time"
    return expr(
        f"struct({time_sql}, {SUPERSEDED_BY} IS NULL AS on_time, {tiebreak_sql})"
    )


def with_expiry(rows: DataFrame, cut_off: datetime) -> DataFrame:
    """Add ``expired``: whether a newer version of the row's file had been imported at or before ``cut_off``."""
    latest_at_cut_off = _get_latest_import_dates(
        rows.filter(col("import_date") <= to_timestamp_ntz_literal(cut_off)),
        ["file_name"],
    ).toDF("file_name", "_then")
    sort_key = history_order(rows)
    is_older = (sort_key["time"] < col("_then")) | (
        ~sort_key["on_time"] & (sort_key["time"] == col("_then"))
    )
    joined = join_skewed(rows, latest_at_cut_off, "file_name")
    return joined.withColumn("expired", is_older.eqNullSafe(True)).drop("_then")


def _get_latest_import_dates(rows: DataFrame, per: Sequence[str]) -> DataFrame:
    return (
        exclude_late_versions(rows)
        .groupBy(*per)
        .agg(F.max("import_date").alias("import_date"))
    )


def filter_by_file_name(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` appears in ``files``."""
    return join_null_safe(
        rows, files.select("file_name").distinct(), "file_name", "left_semi"
    )


def prefilter_by_file_name(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return a superset of ``filter_by_file_name`` without a join, pushing down short stem lists to skip row groups."""
    stems = [
        stem
        for (stem,) in files.select("file_name")
        .distinct()
        .limit(MAX_NAMED_STEMS + 1)
        .collect()
    ]
    return (
        rows.filter(col("file_name").isin(stems))
        if len(stems) <= MAX_NAMED_STEMS
        else rows
    )


def version_history(rows: DataFrame) -> DataFrame:
    """Return one row per version with its number, superseded time, row count and change from the previous count.

    Windows run in two stages, within each day and across days, to limit skew: even for a frequently reloaded file stem,
    a window partition holds at most one day's versions or one row per day. A late version is superseded on arrival.
    """
    row_counts = rows.groupBy(*VERSION, history_order(rows).alias("place")).agg(
        count("*").alias("row_count")
    )
    versions = row_counts.withColumn("day", to_date("place.time"))
    daily_stats = versions.groupBy("file_name", "day").agg(
        count("*").alias("versions"),
        F.min("place.time").alias("first_import"),
        max_by("row_count", "place").alias("last_count"),
    )
    cross_day_window = Window.partitionBy("file_name").orderBy("day")
    day_boundaries = daily_stats.select(
        *("file_name", "day"),
        (F.sum("versions").over(cross_day_window) - col("versions")).alias(
            "versions_before"
        ),
        lead("first_import").over(cross_day_window).alias("next_import"),
        lag("last_count").over(cross_day_window).alias("count_before"),
    )
    intraday_window = Window.partitionBy("file_name", "day").orderBy("place")
    next_import = coalesce(lead("place.time").over(intraday_window), "next_import")
    return versions.join(day_boundaries, ["file_name", "day"]).select(
        *VERSION,
        (col("versions_before") + row_number().over(intraday_window))
        .cast("int")
        .alias("version_no"),
        when(col("place.on_time"), next_import)
        .otherwise(col("import_date"))
        .alias("superseded_at"),
        "row_count",
        (
            col("row_count")
            - coalesce(lag("row_count").over(intraday_window), "count_before")
        ).alias("row_change"),
    )


def get_last_two_versions(versions: DataFrame) -> DataFrame:
    """Return the current (``_age`` 1) and previous (``_age`` 2) version of each file stem with both in the input."""
    latest_first = Window.partitionBy("file_name").orderBy(desc("_place"))
    distinct_versions = versions.select(
        *VERSION, history_order(versions).alias("_place")
    ).distinct()
    ranked = distinct_versions.select(
        *VERSION, row_number().over(latest_first).alias("_age")
    ).filter("_age <= 2")
    return (
        ranked.withColumn("_kept", count("*").over(Window.partitionBy("file_name")))
        .filter("_kept = 2")
        .drop("_kept")
    )


def last_reload_changes(
    facts: DataFrame, compared: Sequence[str] = _COMPARED_COLUMNS
) -> DataFrame:
    """Return the facts ``added``, ``removed`` or ``changed`` between each file's previous and current version.

    Facts are matched on project and date (null-safe). Duplicates within a version resolve to the highest id.
    """
    rows = join_skewed(facts, get_last_two_versions(facts), VERSION, "inner")
    record = struct("surrogate_id", *compared)
    pairs = rows.groupBy("file_name", *FACT_GRAIN).agg(
        max_by(record, when(col("_age") == 2, col("surrogate_id"))).alias("old"),
        max_by(record, when(col("_age") == 1, col("surrogate_id"))).alias("new"),
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~equal_null(f"old.{name}", f"new.{name}"), name)
            for name in sorted(compared)
        ),
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changes = pairs.select(
        "file_name",
        *FACT_GRAIN,
        change_kind.alias("change_kind"),
        col("old.surrogate_id").alias("old_id"),
        col("new.surrogate_id").alias("new_id"),
        when(change_kind == "changed", changed_columns).alias("changed_columns"),
    )
    return changes.filter(~col("changed_columns").eqNullSafe(""))


def compute_totals_as_of(facts: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Compute point-in-time row counts, file counts, stock and take-up by sector and date for each timestamp."""
    as_of_literals = [
        to_timestamp_ntz_literal(timestamp) for timestamp in dict.fromkeys(timestamps)
    ]
    import_date = col("import_date")
    latest_imports = [
        struct(
            as_of.alias("as_of"),
            F.max(when(import_date <= as_of, import_date)).alias("import_date"),
        )
        for as_of in as_of_literals
    ]
    with_measures = exclude_late_versions(facts).withColumns(
        shared_measures(facts.columns)
    )
    eligible_facts = with_measures.filter(
        import_date <= array_max(array(*as_of_literals))
    )
    as_of_versions = eligible_facts.groupBy("file_name").agg(
        array(*latest_imports).alias("_versions")
    )
    per_version = eligible_facts.groupBy(*VERSION, "sector", "date_key").agg(
        count("*").alias("row_count"),
        F.sum("stock").alias("stock"),
        F.sum("taken").alias("taken"),
    )
    snapshots = join_null_safe(
        per_version,
        as_of_versions.select("file_name", inline("_versions")),
        VERSION,
        "inner",
    )
    return snapshots.groupBy("as_of", "sector", "date_key").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("stock").alias("stock"),
        F.sum("taken").alias("taken"),
    )
