"""Test queries on small datasets against hand-calculated results. All names and figures are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from lotledger.queries import (
    audits,
    checks,
    corrections,
    dictionaries,
    files,
    history,
    loads,
    market,
    projects,
)
from lotledger.sources.tables import SCHEMAS
from tests.builders import (
    DICTIONARY_ENTRIES,
    Sheet,
    make_base_tables,
    day,
    make_fact,
    make_inbox_tables,
    make_project,
    make_row,
    table,
    values,
)

LOCATION_CELLS = {"Date_Key": "20240331", "City": "Da Moc", "District": "Quan 2"}
INVESTMENT_ROW = {
    "City": "da moc",
    "Project_Name": "nhà máy",
    "Investor_Nationality": "kr",
    "Industry_lv_1": "dệt",
}
TENANT = LOCATION_CELLS | {"Sub_Project_Name": "Dock", "Project_Type": "Land"}
INFRASTRUCTURE_ROW = LOCATION_CELLS | {
    "Infrastructure_Level_1": "road",
    "Infrastructure_Level_2": "ring",
    "Lat.1": "9",
    "LAT": "10.5",
}
RESENT_ROWS = [
    make_row("One", NLA="100.00004", Form="Open"),
    make_row("Brand New", Date_Key="20230930"),
]

SHEETS = (
    Sheet(
        "Office_LamKhue1_20240331.csv", [make_row("One", NLA="90", Form="Open")], day(1)
    ),
    Sheet("Office_LamKhue1_20240331.csv", RESENT_ROWS, day(2)),
    Sheet(
        "Office_LamKhue2_20240630.csv",
        [make_row("Two", Project_District_Name="-"), make_row("TWO"), make_row("TWO")],
        day(3),
    ),
    Sheet(
        "FDI_20240331.csv",
        [INVESTMENT_ROW | {"Registered_FDI": "1,500", "Email": " Info@Example.test "}]
        * 2,
    ),
    Sheet(
        "IP_Tenant_North_20240331.csv",
        [TENANT | {"Tenant_Name_VN": name, "Acquired_Area": "2"} for name in "ab"],
    ),
    Sheet(
        "Infra_North_20240630.csv",
        [INFRASTRUCTURE_ROW | {"Infratructure_Project": "vành đai 3"}],
    ),
    Sheet(
        "Macro_North_20240331.csv",
        [LOCATION_CELLS | {"Indicator": "CPI", "Value": "3"}],
    ),
    Sheet("PM_Apt_North_20240331.csv", [make_row("Sky", Product_Code="a1")]),
    Sheet("Update_Office_North_1.csv", [make_row("One", NLA="5")]),
)
EXTRA_DICTIONARY_ENTRIES = (
    ("City", None, "LamKhue", "Lam Khue"),
    ("District", None, "No Information", "No Information"),
    ("Project_Name", None, "Nha May", "the factory"),
    ("Investor_Nationality", None, "KR", "Korea"),
    ("Industry_Lv1", None, "det", "Textiles"),
    ("Infrastructure_Level_1", None, "road", "Road"),
    ("Infrastructure_Level_2", None, "ring", "Ring Road"),
)
FEED_FACTS = (
    "feed string, file_name string, import_date timestamp_ntz, date_key bigint, city string, registered_fdi double, "
    "additional_fdi double, nationality string, industry_lv1 string"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    park_attrs = {
        "project_city_name": "Da Moc",
        "project_district_name": "District 2",
        "project_sub_type": "Land",
    }
    project_rows = [
        make_project(1, "One"),
        make_project(2, "Dock", sector="IP", **park_attrs),
        make_project(3, "Sky", sector="APARTMENT"),
    ]
    fact_rows = [
        make_fact(1, 1, file_name="Office_LamKhue1_20240331", nla=100.0),
        make_fact(
            2,
            1,
            file_name="Office_Old",
            date_key=20231231,
            nla=7.0,
            project_city_name="Da Moc",
        ),
        make_fact(
            3,
            2,
            file_name="IP_North",
            sector="IP",
            project_city_name="Da Moc",
            land_leased_land_area=5.0,
        ),
        make_fact(4, None, file_name="Office_Old", date_key=20231399),
    ]
    tables = make_base_tables(
        spark, project_rows, fact_rows, [*DICTIONARY_ENTRIES, *EXTRA_DICTIONARY_ENTRIES]
    ) | make_inbox_tables(spark, *SHEETS)
    for name, file_ids in (
        ("survey_rows", (1, 2, 3)),
        ("sheet_rows", (4, 5, 6, 7, 8)),
        ("patch_rows", (9,)),
    ):
        tables[name] = tables[name].filter(tables[name].file_id.isin(*file_ids))
    tables["source_files"] = tables["source_files"].selectExpr(
        "* EXCEPT (folder)", "if(file_id IN (1, 4), 'archive/x', 'inbox/x') AS folder"
    )
    template_rows = [
        ("OFFICE", column_no, name, 3 if column_no == 2 else None)
        for column_no, name in enumerate([*make_row(""), "NLA"], 1)
    ]
    tables["template_columns"] = table(
        spark, SCHEMAS["template_columns"], template_rows
    )
    tables["feed_facts"] = table(
        spark,
        FEED_FACTS,
        [
            ("FDI", "FDI_20240331", day(1), 20231231, "Da Moc", 4.0),
            ("FDI", "FDI_20240331", day(1), 20240331, "Da Moc", 99.0),
            ("FDI", "FDI_20240331", day(2), 20240331, "Da Moc", 8.0, -2.0),
            ("FDI", "FDI_20240331", day(2), 20240331, None, float("nan"), 2.0),
            ("TENANT", "IP_Tenant_North_20240331", day(1), 20240331, "Da Moc"),
            ("MACRO", "Macro_North_20240331", day(1), 20240331, "Lam Khue"),
            *[("PM", "PM_Apt_North_20240331", day(1), 20240331, "Lam Khue")] * 2,
        ],
    )
    path = tmp_path_factory.mktemp("examples")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


# Each case is (query, columns to compare, expected values in sorted order).
EXAMPLES = [
    (
        checks.preflight,
        "file_id header_faults long_columns duplicate_rows misses new_members ready",
        [
            (1, 1, 0, 0, 0, 0, True),
            (2, 1, 1, 0, 0, 1, True),
            (3, 1, 0, 1, 1, 2, False),
        ],
    ),
    (
        checks.findings_report,
        "kind findings",
        [("audit", 4), ("duplicate", 1), ("miss", 1), ("new_key", 1)],
    ),
    (
        checks.template_diff,
        "file_id column_no actual_name expected_name",
        [
            (1, 8, "Form", None),
            (2, 8, "Form", None),
            (3, 7, None, "NLA"),
        ],
    ),
    (
        checks.length_violations,
        "file_id column_name longest rows_over",
        [(2, "sub_project_name", 9, 1)],
    ),
    (
        checks.duplicate_rows,
        "rule_name row_no last_row_no",
        [("name", 2, 3), ("normalized", 2, 3), ("scoped", 2, 3)],
    ),
    (checks.null_district_report, "file_id row_no project_name", [(3, 1, "Two")]),
    (
        checks.submission_gaps,
        "area cal_year cal_quarter reason",
        [
            ("LamKhue1", 2023, 4, "not_sent"),
            ("LamKhue2", 2024, 1, "rejected"),
        ],
    ),
    (
        files.select_geo_columns,
        "file_id lat_column latitude longitude",
        [(6, "lat", 10.5, None)],
    ),
    (files.unseen_files, "file_id", [3, 5, 6, 7, 8, 9]),
    (dictionaries.dictionary_replace, "district", ["-", *["District 1"] * 5]),
    (
        projects.new_member_report,
        "sub_project_name city report_line",
        [("Brand New", "Lam Khue", 1)],
    ),
    (
        loads.load_single_period,
        "file_id date_key known_key project_key",
        [
            (1, 20240331, 1, 1),
            (2, 20240331, None, 4),
            (2, 20240331, 1, 1),
        ],
    ),
    (
        loads.load_fdi,
        "date_key project_name project_name_eng district registered_fdi email",
        [
            (
                20240331,
                "Nha May",
                "The Factory",
                "No Information",
                1500.0,
                "Info@Example.test",
            ),
        ]
        * 2,
    ),
    (
        loads.load_infrastructure,
        "date_key work_name infrastructure_level_2",
        [(20240630, "Vanh Dai 3", "Ring Road")],
    ),
    (corrections.current_slice, "surrogate_id", [1]),
    (
        audits.file_summary,
        "file_id city record_count stock",
        [(1, "Lam Khue", 1, 90.0), (2, "Lam Khue", 1, 100.00004)],
    ),
    (audits.latest_audit_row, "area file_id submissions", [("LamKhue1", 2, 2)]),
    (
        audits.reconcile_rows,
        "cal_year file_records is_match",
        [(2023, None, False), (2024, 1, True)],
    ),
    (
        audits.audit_other_feeds,
        "feed date_key file_count stored_count outcome",
        [
            ("FDI", 20231231, None, 1, "stored_only"),
            ("FDI", 20240331, 2, 2, "equal"),
            ("INFRA", 20240630, 1, None, "file_only"),
            ("MACRO", 20240331, None, 1, "stored_only"),
            ("MACRO", 20240331, 1, None, "file_only"),
            ("PM", 20240331, 1, 2, "different"),
            ("TENANT", 20240331, 2, 1, "different"),
        ],
    ),
    (
        market.market_summary,
        "city cal_year record_count stock",
        [
            ("Lam Khue", 2023, 1, 7.0),
            ("Lam Khue", 2024, 1, 100.0),
        ],
    ),
    (market.scope_filter, "cal_year cal_quarter", [(2023, 4)]),
    (
        market.park_tenancy,
        "project_key tenant_rows acquired_area leased_land",
        [(2, 2, 4.0, 5.0)],
    ),
    (
        market.fdi_inflows,
        "breakdown group_name cal_year capital capital_to_date quarter_share",
        [
            ("city", None, 2024, 2.0, 2.0, 0.25),
            ("city", "Da Moc", 2023, 4.0, 4.0, 1.0),
            ("city", "Da Moc", 2024, 6.0, 10.0, 0.75),
            ("industry_lv1", None, 2023, 4.0, 4.0, 1.0),
            ("industry_lv1", None, 2024, 8.0, 12.0, 1.0),
            ("nationality", None, 2023, 4.0, 4.0, 1.0),
            ("nationality", None, 2024, 8.0, 12.0, 1.0),
        ],
    ),
    (
        history.fact_integrity,
        "surrogate_id fault",
        [(2, "other_city"), (4, "no_project"), (4, "unknown_date")],
    ),
]


@pytest.fixture(scope="module")
def faulty_folder(spark, tmp_path_factory):
    """Write a dataset with invalid project references and dates, a mistyped price and a project status change."""
    park_row = LOCATION_CELLS | {
        "Sub_Project_Name": "Dock",
        "Status": "Operating",
        "Project_Type": "Land",
        "Developer_Name": "a b",
    }
    product_rows = [
        make_row(name, Product_Code=code)
        for code, name in zip("abcd", ["Sky", "Sky", "Palm", "Bay"], strict=True)
    ]
    sheets = {
        "inbox/IP/Lam Khue/2024/Q1": Sheet("IP_A_20240630.csv", [park_row]),
        "inbox/IP/Da Moc/2024/Q1": Sheet(
            "IP_B_20240630.csv", [park_row, park_row | {"Date_Key": "20231231"}]
        ),
        "inbox/Product mix/Bach Dien": Sheet("PM_VLTH_A_1.csv", product_rows),
        "inbox/Main sector/Lam Khue/2024/Q1": Sheet(
            "Office_A_1.csv", [make_row("One")]
        ),
        "inbox/Main sector/Lam Khue/2024/Q2": Sheet(
            "Office_A_2.csv", [make_row("One")]
        ),
        "inbox/Update": Sheet(
            "Update_Office_1.csv",
            [make_row("One"), make_row("One", Date_Key="20240630"), make_row("Nobody")],
        ),
    }
    villas = [("Palm", "Villa"), ("Palm", None), ("Bay", "Villa")]
    project_rows = [
        make_project(key, name, sector="VLTH", project_type=project_type)
        for key, (name, project_type) in enumerate(villas, 2)
    ]
    statuses = {
        20230331: "Planned",
        20230630: " planned",
        20230930: None,
        20231231: "Open",
        20240331: "OPEN",
    }
    fact_rows = [
        make_fact(
            fact_id,
            1,
            date_key=date_key,
            project_status=status,
            avg_gross_rent=20.0 + fact_id,
        )
        for fact_id, (date_key, status) in enumerate(statuses.items())
    ]
    fact_rows += [
        make_fact(fact_id, None, avg_gross_rent=fact_id + 0.0)
        for fact_id in (*range(15, 35), 2_500_000)
    ]
    tables = make_base_tables(
        spark,
        [make_project(1, "One", current_status="Planned"), *project_rows],
        fact_rows,
    )
    tables |= make_inbox_tables(spark, *sheets.values())
    folder_col = lit(list(sheets))[col("file_id").cast("int") - 1]
    path = tmp_path_factory.mktemp("faults")
    for name, df in (
        tables
        | {"source_files": tables["source_files"].withColumn("folder", folder_col)}
    ).items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


FAULT_EXAMPLES = [
    (
        loads.load_requested_quarter,
        "file_id family verdict",
        [
            *(
                (None, family, None)
                for family in ("Commentary", "FDI", "Infra", "Macro economic")
            ),
            (1, "IP", "misses"),
            (3, "Product mix", "unknown_key"),
            (4, "Main sector", "loaded"),
        ],
    ),
    (
        loads.load_single_period_parks,
        "file_id date_key developer project_key",
        [(1, 20240630, "A B", 5)],
    ),
    (
        projects.product_key_faults,
        "sub_project_name key_fault row_count",
        [
            ("Palm", "ambiguous", 1),
            ("Sky", "unknown", 2),
        ],
    ),
    (
        corrections.patch_faults,
        "row_no project_key key_fault",
        [(2, 1, "orphan"), (3, None, "unknown")],
    ),
    (market.mistyped_prices, "price", [2_500_000.0]),
    (
        market.project_status_history,
        "valid_from valid_to last_seen status reports outdated",
        [
            (20230331, 20231231, 20230630, "Planned", 2, None),
            (20231231, None, 20240331, "Open", 2, True),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, folder, faulty_folder):
    """Yield a future for each query. Queries run concurrently because no single one saturates the machine."""

    def run_query(query, data_dir, columns):
        return values(query(spark, data_dir), *columns.split())

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(run_query, query, data_dir, columns)
        for data_dir, examples in ((faulty_folder, FAULT_EXAMPLES), (folder, EXAMPLES))
        for query, columns, _ in examples
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example", [*EXAMPLES, *FAULT_EXAMPLES], ids=lambda example: example[0].__name__
)
def test_query_returns_expected_result(results, example):
    query, _, expected = example
    assert results[query].result() == expected
