"""Edge-case tests for reports and merges. ``test_queries_match_sql`` covers them on full tables."""

from lotledger.feeds.market import MACRO, MAIN_SECTOR
from lotledger.operators import versions
from lotledger.plans.audit import audit_feeds
from lotledger.plans.indicators import read_current_series, merge_indicator_files
from lotledger.plans.load import load_feeds
from lotledger.reports import market, quality
from tests.builders import (
    FACTS,
    LATER_RUN,
    PROJECTS,
    RUN,
    Sheet,
    calendar,
    day,
    make_fact,
    make_inbox,
    make_project,
    make_row,
    table,
    values,
    make_warehouse,
)


def test_reload_is_compared_only_with_previous_version(spark):
    facts = [
        make_fact(1, 9),
        *(
            make_fact(2, 1, import_date=day(2), nla=1.0),
            make_fact(3, 1, import_date=day(2), nla=2.0),
        ),
        *(make_fact(4, None, import_date=day(2)), make_fact(5, 2, import_date=day(2))),
        *(
            make_fact(6, 1, import_date=day(3), nla=2.0),
            make_fact(7, None, import_date=day(3), nla=0.0, form="New"),
        ),
        *(
            make_fact(8, 3, import_date=day(3)),
            make_fact(9, 1, file_name="loaded once"),
        ),
    ]
    changes_df = versions.last_reload_changes(table(spark, FACTS, facts))
    assert values(
        changes_df, "project_key", "change_kind", "old_id", "new_id", "changed_columns"
    ) == [
        (None, "changed", 4, 7, "form,nla"),
        (2, "removed", 5, None, None),
        (3, "added", None, 8, None),
    ]


def test_version_history_is_contiguous_within_and_across_days(spark):
    noon = day(1).replace(hour=12)
    import_times = [day(1), noon, noon, noon, day(5), day(5)]
    history_df = versions.version_history(
        table(spark, FACTS, [make_fact(1, 1, import_date=ts) for ts in import_times])
    )
    assert values(
        history_df, "version_no", "superseded_at", "row_count", "row_change"
    ) == [(1, noon, 1, None), (2, day(5), 3, 2), (3, None, 2, -1)]


def test_as_of_totals_use_point_in_time_version(spark):
    facts_df = table(
        spark,
        FACTS,
        [
            make_fact(1, 1, import_date=day(2), nla=1.0),
            make_fact(2, 1, import_date=day(4), nla=2.0),
        ],
    )
    totals_df = versions.compute_totals_as_of(
        facts_df, [day(1), day(2), day(3), day(3), day(9)]
    )
    assert values(totals_df, "as_of", "stock") == [
        (day(2), 1.0),
        (day(3), 1.0),
        (day(9), 2.0),
    ]


def test_trends_deduplicate_projects_and_compare_exact_quarters(spark):
    facts = [
        make_fact(1, 1, date_key=20230331, nla=10.0, avg_gross_rent=20.0),
        make_fact(2, 1, nla=99.0, avg_gross_rent=99.0),
        make_fact(
            3,
            1,
            file_name="renamed",
            import_date=day(2),
            nla=10.0,
            avg_gross_rent=20.0,
            leased_area_end_of_q=5.0,
        ),
        make_fact(4, 2, nla=30.0, avg_gross_rent=40.0),
        make_fact(5, 7, nla=1000.0),
    ]
    facts_df = table(spark, FACTS, facts)
    trends_df = market.market_trends(
        facts_df,
        table(spark, PROJECTS, [make_project(1, "A"), make_project(2, "B")]),
        calendar(spark),
    )
    columns = (
        "cal_year",
        "project_count",
        "stock",
        "take_up",
        "price",
        "price_vs_quarter",
        "price_vs_year",
    )
    assert values(trends_df, *columns) == [
        (2023, 1, 10.0, None, 20.0, None, None),
        (2024, 2, 40.0, 0.5, 35.0, None, 1.75),
    ]
    duplicates_df = quality.double_counted(facts_df)
    assert values(
        duplicates_df, "project_key", "file_count", "keep_id", "excess_stock"
    ) == [(1, 2, 3, 99.0)]


def test_audit_passes_after_load_and_detects_later_revision(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    indicator_row = {"Date_Key": "20240331", "City": "Da Moc", "Indicator": "CPI"}
    inbox = make_inbox(
        spark,
        Sheet("Office_A_1.csv", [make_row("One", NLA="1.6")]),
        Sheet("Macro_A_1.csv", [indicator_row]),
    )
    load_feeds([MAIN_SECTOR, MACRO], inbox, warehouse, RUN)
    for feed in (MAIN_SECTOR, MACRO):
        assert set(values(audit_feeds([feed], inbox, warehouse, RUN), "outcome")) == {
            "equal"
        }

    revised_inbox = make_inbox(
        spark,
        Sheet(
            "Office_A_1.csv",
            [make_row("One", NLA="2.1"), make_row("Two", Date_Key="Q1")],
        ),
    )
    audit_feeds([MAIN_SECTOR], revised_inbox, warehouse, LATER_RUN)
    differences_df = warehouse.read("main_sector_differences_export").filter(
        "metric = 'stock'"
    )
    assert values(
        differences_df, "date_key", "file_value", "stored_value", "outcome"
    ) == [(None, 0, None, "file_only"), (20240331, 2, 1, "different")]


def test_indicator_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_indicator_row(value):
        return {
            "Date_Key": "20240331",
            "City": "Da Moc",
            "Indicator": "cpi",
            "Value": value,
        }

    inbox = make_inbox(
        spark,
        Sheet(
            "Macro_A_1.csv", [make_indicator_row("2"), make_indicator_row("3")], day(5)
        ),
        Sheet("Macro_B_1.csv", [make_indicator_row("1")], day(1)),
        Sheet("Macro_C_1.csv", [make_indicator_row("n/a")], day(9)),
    )
    warehouse = make_warehouse(spark, tmp_path)
    merge_indicator_files(inbox.only(inbox.files.filter("file_id = 1")), warehouse, RUN)
    merge_indicator_files(inbox, warehouse, LATER_RUN)
    assert values(
        read_current_series(warehouse),
        "first_figure",
        "latest_figure",
        "file_id",
        "reports",
        "revised",
    ) == [(1.0, 3.0, 1, 3, True)]
