"""Roll back faulty loads, restoring the previous versions while preserving later loads."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, equal_null, isnull, lit, max_by, when

from lotledger import tables
from lotledger.columns import SERIES_KEY, SUPERSEDED_BY
from lotledger.feeds.market import STANDARD_FEEDS
from lotledger.feeds.spec import Feed
from lotledger.functions.parsing import to_timestamp_ntz_literal
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.operators.versions import history_order
from lotledger.plans.history import (
    FEED_FACT_TABLE,
    MARKET_FACT_TABLE,
    VERSION_KEY,
    FactTable,
    History,
    index_versions,
    table_of,
)
from lotledger.session import for_wide_rows, run_concurrently
from lotledger.sinks.warehouse import PART, Change, Run, Warehouse, get_part_names

_JOB_NAME = "withdraw loads"


def withdraw_loads(
    start: datetime,
    end: datetime,
    warehouse: Warehouse,
    run: Run,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
) -> DataFrame:
    """Withdraw rows imported between ``start`` (inclusive) and ``end`` (exclusive) from every fact table.

    The rows move unchanged to ``<table>_withdrawn`` in the same commit that rewrites the parts containing them. Other
    parts and all projects are unaffected, and withdrawn IDs are never reused. A late-arriving file that was superseded
    by a withdrawn load replaces that load. Archived versions remain in the archive.

    Returns the rows appended to ``withdrawals``: each withdrawn or restored version with its ``outcome``
    (``withdrawn_current``, ``withdrawn_superseded`` or ``restored``), flagged ``needs_reload`` if no version of its
    file stem remains. The operation is idempotent.
    """
    if not warehouse.is_done(_JOB_NAME, run):
        history = _get_fact_history(warehouse, feeds)
        is_faulty = (col("import_date") >= to_timestamp_ntz_literal(start)) & (
            col("import_date") < to_timestamp_ntz_literal(end)
        )
        with for_wide_rows(warehouse.spark), warehouse.change(_JOB_NAME, run) as change:
            audit_columns = {"withdrawn_at": run.import_date, "run_id": lit(run.id)}
            planned = change.append(
                tables.WITHDRAWALS,
                _plan_version_outcomes(history.versions(), is_faulty).withColumns(
                    audit_columns
                ),
            )
            tasks = (
                partial(_apply_withdrawal, table, planned, is_faulty, warehouse, change)
                for table in history.tables
            )
            run_concurrently(warehouse.spark, *tasks)
        index_versions(warehouse, history.tables)
    return warehouse.written_by(run, tables.WITHDRAWALS, _JOB_NAME)


def get_affected_rows(
    warehouse: Warehouse, run: Run, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> DataFrame:
    """Return the rows withdrawn or restored by a run, as currently stored, with their version's ``outcome``."""
    planned = warehouse.written_by(run, tables.WITHDRAWALS, _JOB_NAME)

    def read_affected_rows(table: FactTable, name: str) -> DataFrame:
        table_plan = planned.filter(
            (col("stored_in") == table.name)
            & (col("is_withdrawn") == (name != table.name))
        )
        versions = table_plan.select(
            *VERSION_KEY, "stored_in", "outcome", "needs_reload"
        ).distinct()
        return table.joined(warehouse.read(name), versions, "inner")

    return union_all(
        read_affected_rows(table, name)
        for table in _get_fact_history(warehouse, feeds).tables
        for name in (table.name, table.name + tables.WITHDRAWN_SUFFIX)
        if name in warehouse
    )


def _get_fact_history(warehouse: Warehouse, feeds: Sequence[Feed]) -> History:
    return History(
        warehouse, [MARKET_FACT_TABLE, FEED_FACT_TABLE, *map(table_of, feeds)]
    )


def _plan_version_outcomes(versions: DataFrame, is_faulty: Column) -> DataFrame:
    order = history_order(versions)
    is_retained = ~col("is_withdrawn")
    flagged = versions.withColumns(
        {
            "is_withdrawn": is_faulty.eqNullSafe(True),
            "_of_market": isnull("series_feed"),
        }
    )
    latest_imports = flagged.groupBy(*SERIES_KEY).agg(
        max_by("import_date", order).alias("_before"),
        max_by("import_date", when(is_retained, order)).alias("_after"),
    )
    reload_flags = flagged.groupBy("_of_market", "file_name").agg(
        bool_and("is_withdrawn").alias("needs_reload")
    )
    was_current = equal_null("import_date", "_before")
    outcome = when(
        ~is_retained,
        when(was_current, "withdrawn_current").otherwise("withdrawn_superseded"),
    ).when(equal_null("import_date", "_after") & ~was_current, "restored")
    joined = join_null_safe(
        join_null_safe(flagged, latest_imports, SERIES_KEY),
        reload_flags,
        ["_of_market", "file_name"],
    )
    output_columns = (
        "stored_in",
        PART,
        *VERSION_KEY,
        SUPERSEDED_BY,
        "row_count",
        "is_withdrawn",
        "needs_reload",
    )
    return joined.select(*output_columns, outcome.alias("outcome")).dropna(
        subset="outcome"
    )


def _apply_withdrawal(
    table: FactTable,
    planned: DataFrame,
    is_faulty: Column,
    warehouse: Warehouse,
    change: Change,
) -> None:
    table_plan = planned.filter(col("stored_in") == table.name)
    promoted = table_plan.filter(f"NOT is_withdrawn AND {SUPERSEDED_BY} IS NOT NULL")
    if not (parts := get_part_names(table_plan.filter("is_withdrawn").union(promoted))):
        return
    rows = warehouse.read(table.name, parts)
    remaining = rows.filter(~is_faulty.eqNullSafe(True))
    if SUPERSEDED_BY in rows.columns:
        flagged = table.joined(
            remaining,
            promoted.selectExpr(*VERSION_KEY, "true AS _promoted").distinct(),
            "left",
        )
        updated_superseded_by = when(isnull("_promoted"), col(SUPERSEDED_BY))
        remaining = flagged.withColumn(SUPERSEDED_BY, updated_superseded_by).drop(
            "_promoted"
        )
    run_concurrently(
        warehouse.spark,
        lambda: change.append(
            table.name + tables.WITHDRAWN_SUFFIX, rows.filter(is_faulty), table.layout
        ),
        lambda: change.append(table.name, remaining, table.layout, instead_of=parts),
    )
