from datetime import datetime

import pytest

from lotledger.feeds import market, side
from lotledger.feeds.spec import Feed, Field
from lotledger.functions.parsing import number
from lotledger.operators.versions import current_rows
from lotledger.plans.audit import audit_feeds
from lotledger.plans.load import load_feeds
from lotledger.plans.side_tables import store_side_tables
from lotledger.sinks.warehouse import Change, Warehouse
from tests.builders import (
    LATER_RUN,
    RUN,
    Sheet,
    day,
    dictionary,
    make_fact,
    make_inbox,
    make_project,
    make_row,
    values,
    make_warehouse,
)

VILLA = {"sector": "VLTH", "project_grade": None, "project_type": "Villa"}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load valid and invalid main-sector files into a warehouse that already holds a future-dated version."""
    projects = [
        make_project(5, "Sun Tower"),
        make_project(7, "SUN  tower"),
        make_project(6, "Palm Bay", **VILLA),
    ]
    facts = [make_fact(40, 7, import_date=datetime(2030, 1, 1))]
    warehouse = make_warehouse(
        spark, tmp_path_factory.mktemp("load"), projects=projects, facts=facts
    )
    row_with_measures = make_row("sún tower", NLA="1,200", Efficiency="0.8")
    inbox = make_inbox(
        spark,
        Sheet(
            "Office_North_20240331.xlsx",
            [make_row("Moon Court"), row_with_measures],
            day(9),
        ),
        Sheet(
            "Office_North_20240331.csv",
            [make_row("MOON COURT", Date_Key="20231231", Remark=" see map")],
            day(2),
        ),
        Sheet(
            "Office_Twice_20240331.csv",
            [
                make_row(None),
                make_row("Lost", Project_City_Name="Atlantis"),
                make_row(None),
            ],
        ),
        Sheet(
            "Office_Lost_20240331.csv",
            [make_row("Kept Out"), make_row("Lost", Project_District_Name=" n/a")],
        ),
        Sheet("Office_Blank_20240331.csv", [dict.fromkeys(make_row(""))]),
        Sheet(
            "Apt_Old_20240331.csv",
            [
                make_row(
                    "Sky", Grade="A+", Area_NFA_Max="70", Area_GFA_Max="80", NLA="9"
                )
            ],
        ),
        Sheet(
            "VLTH_Plain_20240331.csv", [make_row("Palm Bay", Sub_Project_Type="villa")]
        ),
        Sheet(
            "VLTH_Branded_20240331.csv",
            [make_row("Palm Bay", Sub_Project_Type="villa", Branded_Flag=None)],
        ),
        Sheet("notes.txt", [make_row("Stray")]),
    )
    load_feeds([market.MAIN_SECTOR], inbox, warehouse, RUN)
    return inbox, warehouse


def read_written_rows(loaded, table_name):
    return loaded[1].written_by(RUN, table_name)


def test_load_log_records_verdict_per_file(loaded):
    assert values(
        read_written_rows(loaded, "load_log"),
        "file_id",
        "verdict",
        "rows_read",
        "rows_loaded",
    ) == [
        (1, "loaded", 2, 2),
        (2, "loaded", 1, 1),
        (3, "duplicates", 3, 0),
        (4, "misses", 2, 0),
        (5, "empty", 0, 0),
        (6, "loaded", 1, 1),
        (7, "loaded", 1, 1),
        (8, "loaded", 1, 1),
    ]


def test_rejected_files_are_quarantined_in_full_with_reasons(loaded):
    rejected_df = read_written_rows(loaded, "rejected_rows")
    assert values(rejected_df, "file_id", "row_no") == [
        (3, 1),
        (3, 2),
        (3, 3),
        (4, 1),
        (4, 2),
    ]
    assert " n/a" in rejected_df.filter("file_id = 4 AND row_no = 2").first().cells
    assert values(
        read_written_rows(loaded, "findings").filter("kind <> 'new_key'"),
        "file_id",
        "kind",
        "blocking",
    ) == [
        (3, "duplicate", True),
        (3, "miss", True),
        (4, "miss", True),
        (6, "miss", False),
    ]
    assert values(
        read_written_rows(loaded, "missing_values_export"),
        "domain_name",
        "missing_value",
    ) == [("City", "atlantis"), ("District", None), ("Grade", "a+")]


def test_new_projects_get_sequential_keys_in_first_seen_order(loaded):
    assert values(
        read_written_rows(loaded, "projects"),
        "project_key",
        "sub_project_name",
        "date_key",
        "branded_flag",
    ) == [
        (8, "Sky", 20240331, None),
        (9, "Palm Bay", 20240331, 1),
        (10, "Moon Court", 20231231, None),
    ]
    assert values(
        read_written_rows(loaded, "market_facts"), "file_id", "row_no", "project_key"
    ) == [(1, 1, 10), (1, 2, 7), (2, 1, 10), (6, 1, 8), (7, 1, 6), (8, 1, 9)]


def test_latest_file_per_stem_is_current_despite_future_dated_version(loaded):
    facts_df = (
        loaded[1]
        .read("market_facts")
        .filter(f"run_id IS DISTINCT FROM '{LATER_RUN.id}'")
    )
    assert values(
        current_rows(facts_df).filter("file_name = 'Office_North_20240331'"), "file_id"
    ) == [1, 1]
    assert values(facts_df, "surrogate_id") == list(range(40, 47))


def test_cells_are_conformed_to_sector_schema(loaded):
    facts = {
        (row.file_id, row.row_no): row
        for row in read_written_rows(loaded, "market_facts").collect()
    }
    assert (facts[1, 2].project_name, facts[1, 2].nla, facts[1, 2].efficiency) == (
        "Sun Tower",
        1200.0,
        0.8,
    )
    assert facts[2, 1].other_cells == {"remark": " see map"}
    assert (facts[6, 1].area_nsa_max, facts[6, 1].area_nfa_max) == (70.0, 80.0)
    assert (facts[6, 1].grade, facts[6, 1].nla, facts[7, 1].grade) == (
        "Unrated",
        None,
        None,
    )


def test_control_totals_are_logged_for_accepted_files(loaded):
    assert values(
        read_written_rows(loaded, "control_log"), "file_id", "num_record", "stock"
    ) == [(1, 2, 1200), (2, 1, 0), (6, 1, 0), (7, 1, 0), (8, 1, 0)]


def test_retry_is_idempotent_and_reload_adds_versions_but_no_projects(loaded):
    inbox, warehouse = loaded
    load_feeds([market.MAIN_SECTOR], inbox, warehouse, RUN)
    load_feeds([market.MAIN_SECTOR], inbox, warehouse, LATER_RUN)
    assert warehouse.read("market_facts").count() == 1 + 6 + 6
    assert warehouse.written_by(LATER_RUN, "projects").isEmpty()


def test_retry_completes_load_that_failed_after_writing_projects(
    spark, tmp_path, monkeypatch
):
    warehouse = make_warehouse(spark, tmp_path, facts=[make_fact(1, 30)])
    inbox = make_inbox(
        spark, Sheet("Office_North_20240331.csv", [make_row("One"), make_row("Two")])
    )
    original_append = Change.append

    def append_then_fail(change, table_name, df, *args, **kwargs):
        result = original_append(
            change,
            table_name,
            df.limit(1) if table_name == "market_facts" else df,
            *args,
            **kwargs,
        )
        if table_name == "market_facts":
            raise ConnectionError
        return result

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Change, "append", append_then_fail)
        load_feeds([market.MAIN_SECTOR], inbox, warehouse, RUN)
    assert values(warehouse.read("projects"), "project_key") == [31, 32]
    assert values(current_rows(warehouse.read("market_facts")), "project_key") == [30]

    load_feeds([market.MAIN_SECTOR], inbox, warehouse, RUN)
    assert values(warehouse.read("projects"), "project_key") == [31, 32]
    assert values(warehouse.read("market_facts"), "project_key", "known_key") == [
        (30, None),
        (31, None),
        (32, None),
    ]
    assert warehouse.read("load_log").count() == 1


def test_all_feeds_load_in_one_run_against_preexisting_projects(spark, tmp_path):
    projects = [
        make_project(1, "Palm Bay", **VILLA),
        make_project(2, "Two Kinds", **VILLA),
        make_project(3, "Two Kinds", **VILLA | {"project_type": None}),
    ]
    warehouse = make_warehouse(spark, tmp_path, projects=projects)
    location_row = {"Date_Key": "20240331", "City": "Da Moc", "District": "Quan 2"}
    park_row = location_row | {"Status": "Operating", "Project_Type": "Land"}
    inbox = make_inbox(
        spark,
        Sheet("Apt_North_20240331.csv", [make_row("Sky")]),
        Sheet("PM_Apt_North_20240331.csv", [make_row("Sky", Product_Code="a1")]),
        Sheet("PM_VLTH_North_20240331.csv", [make_row("Palm Bay", Product_Code="v1")]),
        Sheet("PM_VLTH_South_20240331.csv", [make_row("Two Kinds", Product_Code="v1")]),
        Sheet("PM_Hotel_North_20240331.csv", [make_row("Palm Bay")]),
        Sheet(
            "IP_North_20240331.csv", [park_row | {"Sub_Project_Name": "Dock"}, park_row]
        ),
        Sheet(
            "IP_Tenant_North_20240331.csv",
            [location_row | {"Is_New": "1", "Industry_lv_2": "glass"}],
        ),
        Sheet(
            "Commentary_North_20240630.csv",
            [location_row | {"Commentary_Image": "q2/Chart.png"}],
        ),
        Sheet("Commentary_North_final.csv", [location_row]),
    )
    load_log_df = load_feeds(market.STANDARD_FEEDS, inbox, warehouse, RUN)

    assert [verdict for _, verdict in values(load_log_df, "file_id", "verdict")] == [
        "loaded",
        "unknown_key",
        "loaded",
        "unknown_key",
        "bad_name",
        "loaded",
        "loaded",
        "loaded",
        "bad_name",
    ]
    assert values(warehouse.read("market_facts"), "sector", "project_key") == [
        ("APARTMENT", 4),
        ("IP", 5),
        ("IP", 6),
    ]
    assert values(warehouse.read("product_mix"), "project_key", "product_code") == [
        (1, "V1")
    ]
    assert values(warehouse.read("park_tenants"), "industry_lv2", "other_cells") == [
        ("Glass", {})
    ]
    assert values(warehouse.read("commentaries"), "date_key", "commentary_image") == [
        (20240630, "q2/Chart.png")
    ]
    assert values(warehouse.read("findings").filter("kind = 'date'"), "file_id") == [8]
    assert values(
        warehouse.read("audit_results"), "file_value", "stored_value", "outcome"
    ) == [(1, 2, "different")]


def test_initial_load_requires_only_dictionary(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), {"dictionary_entries": dictionary(spark)}
    )
    load_feeds(
        [market.MAIN_SECTOR],
        make_inbox(spark, Sheet("Office_North_20240331.csv", [make_row("One")])),
        warehouse,
        RUN,
    )
    assert values(
        warehouse.read("market_facts"), "surrogate_id", "project_key", "import_date"
    ) == [(1, 1, RUN.time)]


def test_new_feed_requires_only_feed_spec(spark, tmp_path):
    car_parks_feed = Feed(
        "car_parks",
        ("PARKING",),
        "car_parks",
        fields=(market.DATE_KEY, Field("spaces", number)),
    )
    warehouse = make_warehouse(spark, tmp_path)
    load_feeds(
        [car_parks_feed],
        make_inbox(spark, Sheet("Parking_North.csv", [{"Spaces": "1,200"}])),
        warehouse,
        RUN,
    )
    assert values(warehouse.read("car_parks"), "file_name", "spaces") == [
        ("Parking_North", 1200.0)
    ]


def test_side_tables_are_appended_or_replaced(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    for run, name in ((RUN, "đông"), (RUN, "retry"), (LATER_RUN, "tây")):
        inbox = make_inbox(
            spark,
            Sheet("Education.csv", [{"School_Name": name}]),
            Sheet("InfraMap.csv", [{name: " 0 "}]),
        )
        store_side_tables([side.SCHOOLS, side.ROUTE_POINTS], inbox, warehouse, run)
    assert values(warehouse.read("schools"), "school_name", "import_date") == [
        ("Tay", LATER_RUN.time)
    ]
    assert values(warehouse.read("infrastructure_map"), "run_id", "other_cells") == [
        ("first", {"đông": " 0 "}),
        ("second", {"tây": " 0 "}),
    ]


def test_unresolved_lookup_misses_persist_across_loads_and_overflow_is_reported(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    unknown_city_sheets = [
        Sheet(f"Office_{city}_1.csv", [make_row("One", Project_City_Name=city)])
        for city in ("Atlantis", "Mended")
    ]
    load_feeds(
        [market.MAIN_SECTOR], make_inbox(spark, *unknown_city_sheets), warehouse, RUN
    )
    corrected_inbox = make_inbox(
        spark, Sheet("Office_Mended_1.csv", [make_row("One", NLA="3e21")])
    )
    load_feeds([market.MAIN_SECTOR], corrected_inbox, warehouse, LATER_RUN)
    assert values(warehouse.read("missing_values_export"), "missing_value") == [
        "atlantis"
    ]
    assert values(warehouse.written_by(LATER_RUN, "findings"), "kind") == [
        "new_key",
        "overflow",
    ]
    audit_df = audit_feeds([market.MAIN_SECTOR], corrected_inbox, warehouse, LATER_RUN)
    assert values(audit_df.filter("outcome <> 'equal'"), "metric", "outcome") == [
        ("stock", "overflow")
    ]
