"""Test the balance checks and the editors' worklist against manually computed results."""

from datetime import timedelta

from lotledger.reports.balances import imbalances
from lotledger.reports.worklist import repair_states
from tests.builders import FACTS, calendar, day, make_fact, table, values


def test_balances_use_latest_fact_per_quarter_and_compare_only_consecutive_quarters(
    spark,
):
    apartment_fields = {"sector": "APARTMENT", "total_launched_units": 50.0}
    facts = [
        make_fact(1, 1, date_key=20231130, nla=1.0),
        make_fact(
            2,
            1,
            date_key=20231231,
            nla=100.0,
            leased_area_end_of_q=60.0,
            vacant_area=40.005,
            file_name="earlier",
        ),
        make_fact(3, 1, nla=90.0, leased_area_end_of_q=60.0, vacant_area=35.0),
        make_fact(4, 1, date_key=20240930, nla=500.0),
        make_fact(
            5,
            1,
            nla=7.0,
            leased_area_end_of_q=1.0,
            import_date=day(1) - timedelta(days=1),
        ),
        make_fact(6, 2, total_sold_units=50.0, **apartment_fields),
        make_fact(
            7,
            2,
            date_key=20240630,
            total_sold_units=45.0,
            quarterly_sales=5.0,
            available_units=5.0,
            **apartment_fields,
        ),
        make_fact(8, None, nla=9.0, leased_area_end_of_q=1.0),
        make_fact(9, 3, date_key=20240231, nla=9.0, leased_area_end_of_q=1.0),
        make_fact(10, 4, sector="HOTEL", total_supply=9.0, leased_rooms=1.0),
    ]
    imbalances_df = imbalances(table(spark, FACTS, facts), calendar(spark))
    assert values(
        imbalances_df,
        "surrogate_id",
        "rule_name",
        "previous_id",
        "reported",
        "expected",
    ) == [
        (3, "remainder", None, 35.0, 30.0),
        (3, "supply", 2, 0.0, -10.0),
        (7, "sales", 6, 5.0, -5.0),
    ]


def test_assigns_repair_state_to_each_rejected_file(spark, scratch):
    resubmitted_at = day(1) + timedelta(seconds=5, microseconds=999_999)
    files = [
        (1, "a", day(1), "misses", 7),
        (2, "a", resubmitted_at, "accepted", None),
        (3, "a", resubmitted_at, "duplicates", 7),
        (4, "a", day(3), "accepted", 8),
        (5, "a", day(4), "accepted", 9),
        (6, "a", day(5), "misses", 7),
        (7, "a", day(6), "misses", 7),
        (8, "b", day(2), "misses", 7),
        (9, "A", day(9), "bad_name", None),
        (10, "c", day(8), "misses", None),
    ]
    schema = "file_id bigint, file_name string, file_date timestamp_ntz, verdict string, editor bigint"
    states_df = repair_states(table(spark, schema, files), scratch)
    assert values(
        states_df,
        "file_id",
        "state",
        "mended_file_id",
        "mended_by",
        "seconds_to_mend",
        "queue_place",
    ) == [
        (1, "mended", 2, None, 5, None),
        (3, "mended", 4, 8, 2 * 86_400 - 6, None),
        (6, "resent", None, None, None, None),
        (7, "stale", None, None, None, 2),
        (8, "missing", None, None, None, 1),
        (9, "missing", None, None, None, 2),
        (10, "missing", None, None, None, 1),
    ]
