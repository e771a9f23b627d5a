"""Tests that versioned facts are read and updated at a cost independent of history size."""

import re

import pytest

from lotledger.cli import REPORTS
from lotledger.feeds.market import FOREIGN_INVESTMENT, MAIN_SECTOR
from lotledger.operators import totals, versions
from lotledger.plans.audit import compare_with_stored
from lotledger.plans.history import MARKET_FACT_TABLE, History, index_versions, table_of
from lotledger.plans.load import load_feeds, exclude_loaded_files
from lotledger.plans.withdrawal import get_affected_rows, withdraw_loads
from lotledger.session import sql_settings
from lotledger.sinks import layouts
from lotledger.sinks.warehouse import Change, Run, Warehouse
from tests.builders import (
    FACTS,
    LATER_RUN,
    RUN,
    Sheet,
    day,
    make_fact,
    make_inbox,
    make_project,
    make_row,
    table,
    values,
    make_warehouse,
)
from tests.expected import assert_same_rows
from tests.plans import (
    SIMULATED_CLUSTER_CONF,
    get_pre_shuffle_operators,
    get_scanned_parts,
    count_scanned_rows,
)

FEED_FACTS = "record_id bigint, feed string, file_name string, import_date timestamp_ntz, date_key bigint"


def store(
    warehouse: Warehouse, import_day: int, *stems: str, **overrides: object
) -> str:
    """Append one fact per file stem, imported on ``import_day``, and return the new table part."""
    shared_values = {
        "import_date": day(import_day),
        "nla": float(import_day),
    } | overrides
    facts = [
        make_fact(10 * import_day + i, 1 + i, file_name=stem) | shared_values
        for i, stem in enumerate(stems)
    ]
    with warehouse.change("store", Run()) as change:
        change.append(
            "market_facts",
            table(warehouse.spark, FACTS, facts).coalesce(1),
            MARKET_FACT_TABLE.layout,
        )
    return warehouse.parts("market_facts")[-1]


def get_current_ids(warehouse: Warehouse) -> list[int]:
    current_ids = values(History(warehouse).current(), "surrogate_id")
    assert current_ids == values(
        versions.current_rows(warehouse.read("market_facts")), "surrogate_id"
    )
    return current_ids


@pytest.fixture
def warehouse(spark, tmp_path):
    projects = [make_project(1, "One"), make_project(2, "Two")]
    return make_warehouse(
        spark, tmp_path, projects=projects, facts=[make_fact(1, 1, file_name="a")]
    )


def test_reports_do_not_scan_fully_superseded_loads(warehouse):
    _, partly_superseded_part, _, previous_part, latest_part = (
        store(warehouse, import_day, *stems)
        for import_day, stems in enumerate(["a", "ab", "a", "a", "a"], start=2)
    )
    index_versions(warehouse)
    all_facts_df = warehouse.read("market_facts")
    for name, (report, read_facts, *other_tables) in REPORTS.items():
        result_df = report(
            read_facts(History(warehouse)), *map(warehouse.read, other_tables)
        )
        if name != "history":
            expected_parts = (
                {previous_part, latest_part}
                if name == "last-changes"
                else {partly_superseded_part, latest_part}
            )
            assert get_scanned_parts(result_df, "market_facts") == expected_parts
        if name in ("trends", "summary", "last-changes"):
            assert_same_rows(
                result_df.collect(),
                report(all_facts_df, *map(warehouse.read, other_tables)).collect(),
            )


def test_history_includes_unindexed_loads(warehouse):
    store(warehouse, 2, "b")
    assert get_current_ids(warehouse) == [1, 20]
    index_versions(warehouse)
    latest_part = store(warehouse, 3, "a", "b")
    assert get_current_ids(warehouse) == [30, 31]
    assert get_scanned_parts(History(warehouse).versions(), "market_facts") == {
        latest_part
    }


def test_investment_file_supersedes_only_matching_dates_in_both_tables(spark, tmp_path):
    existing_rows = [
        (1, "FDI", "f", day(1), 1),
        (2, "FDI", "f", day(1), 2),
        (3, "FDI", "f", day(1), None),
    ]
    base_tables = {
        "feed_facts": table(
            spark, FEED_FACTS, [*existing_rows, (4, "INFRA", "f", day(5), 1)]
        )
    }
    warehouse = Warehouse(spark, str(tmp_path), base_tables)
    feed_table = table_of(FOREIGN_INVESTMENT)
    with warehouse.change("store", RUN) as change:
        change.append(
            feed_table.name,
            table(spark, FEED_FACTS, [(5, None, "f", day(2), 2)]).drop("feed"),
            feed_table.layout,
        )
    assert values(History.of(FOREIGN_INVESTMENT, warehouse).current(), "record_id") == [
        1,
        3,
        5,
    ]
    withdraw_loads(day(2), day(3), warehouse, RUN)
    assert values(
        get_affected_rows(warehouse, RUN), "record_id", "outcome", "needs_reload"
    ) == [(2, "restored", False), (5, "withdrawn_current", False)]


def test_audit_prunes_fact_scan_by_stem_and_shuffles_only_aggregates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layouts, "SORTED_ROW_GROUP_BYTES", 32 * 1024)
    unsorted_df = spark.range(200_000, numPartitions=2).selectExpr(
        "id AS surrogate_id",
        "'Office_' || id % 400 AS file_name",
        "timestamp_ntz'2024-02-01' AS import_date",
        "'OFFICE' AS sector",
        "20240331L AS date_key",
        "double(id) AS nla",
    )
    with warehouse.change("store", RUN) as change:
        change.replace(
            "market_facts",
            unsorted_df.unionByName(table(spark, FACTS, []), True),
            MARKET_FACT_TABLE.layout,
        )
    store(warehouse, 1, "Office_7")
    index_versions(warehouse)
    stems_df = table(
        spark, "file_name string", [("Office_7",), ("Office_123",), ("Office_399",)]
    )
    all_metrics_df = totals.compute_stored_metrics(
        *map(warehouse.read, ("market_facts", "calendar_days")), MAIN_SECTOR.control
    )
    metrics_df = spark.createDataFrame(
        all_metrics_df.join(stems_df, "file_name").toArrow()
    )

    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        comparison_df = compare_with_stored(
            metrics_df, stems_df, MAIN_SECTOR, warehouse
        )
        assert 1500 <= count_scanned_rows(comparison_df, "nla") < 20_000
        assert values(comparison_df, "outcome") == ["equal"] * 12
    monkeypatch.setattr(versions, "MAX_NAMED_STEMS", 2)
    with sql_settings(spark, SIMULATED_CLUSTER_CONF):
        comparison_df = compare_with_stored(
            metrics_df, stems_df, MAIN_SECTOR, warehouse
        )
        assert all(
            re.search("HashAggregate", "".join(operators))
            for operators in get_pre_shuffle_operators(comparison_df, "import_date")
        )
        assert values(comparison_df, "outcome") == ["equal"] * 12


def test_withdrawal_restores_previous_versions_and_is_crash_safe(
    warehouse, monkeypatch
):
    earlier_part, *faulty_parts, later_part = (
        store(warehouse, import_day, *stems)
        for import_day, stems in enumerate(["a", "ac", "ab", "b"], start=2)
    )
    original_append = Change.append

    def append_then_fail(change, table_name, *args, **kwargs):
        result = original_append(change, table_name, *args, **kwargs)
        if table_name == "market_facts":
            raise ConnectionError
        return result

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Change, "append", append_then_fail)
        withdraw_loads(day(3), day(5), warehouse, RUN)
    assert get_current_ids(warehouse) == [31, 40, 50]

    withdraw_loads(day(3), day(5), warehouse, RUN)
    assert values(
        get_affected_rows(warehouse, RUN),
        "surrogate_id",
        "nla",
        "outcome",
        "needs_reload",
    ) == [
        (20, 2.0, "restored", False),
        (30, 3.0, "withdrawn_superseded", False),
        (31, 3.0, "withdrawn_current", True),
        (40, 4.0, "withdrawn_current", False),
        (41, 4.0, "withdrawn_superseded", False),
    ]
    assert get_current_ids(warehouse) == [20, 50]
    parts = warehouse.parts("market_facts")
    assert {earlier_part, later_part} < {*parts} and {*faulty_parts}.isdisjoint(parts)
    assert withdraw_loads(day(3), day(5), warehouse, LATER_RUN).isEmpty()
    assert warehouse.parts("market_facts") == parts


@pytest.mark.parametrize(
    ("of_session", "of_writes"), [("8000", "2000"), ("7000", "7000")]
)
def test_withdrawal_limits_codegen_method_size_when_rewriting_facts(
    spark, warehouse, monkeypatch, of_session, of_writes
):
    store(warehouse, 2, "a")
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits_by_table = {}
    original_write = layouts.WriteLayout.write

    def spy_write(layout, df, path):
        limits_by_table[path.split("/")[-2]] = spark.conf.get(conf_key)
        original_write(layout, df, path)

    monkeypatch.setattr(layouts.WriteLayout, "write", spy_write)
    with sql_settings(spark, {conf_key: of_session}):
        withdraw_loads(day(1), day(3), warehouse, RUN)
        assert (limits_by_table["market_facts"], spark.conf.get(conf_key)) == (
            of_writes,
            of_session,
        )


def test_withdrawal_makes_late_arriving_file_current_and_allows_reload(
    spark, warehouse
):
    inbox = make_inbox(
        spark,
        Sheet("Office_A.csv", [make_row("One")], day(2)),
        Sheet("Office_A.csv", [make_row("Two")], day(1)),
    )
    for file_id, run in ((1, RUN), (2, LATER_RUN)):
        load_feeds(
            [MAIN_SECTOR],
            inbox.only(inbox.files.filter(f"file_id = {file_id}")),
            warehouse,
            run,
            stream="s",
        )
    assert get_current_ids(warehouse) == [1, 2]
    withdraw_loads(RUN.time, LATER_RUN.time, warehouse, RUN)
    assert get_current_ids(warehouse) == [1, 3]
    assert values(exclude_loaded_files(inbox, warehouse).files, "file_id") == [1]
