"""Tests for dictionary and template imports. All workbooks, including the corrupt ones, are synthetic."""

import re

import pyarrow.parquet as pq

from lotledger.feeds.market import MAIN_SECTOR
from lotledger.plans import dictionary_upkeep
from lotledger.plans.judge import conform_feed, read_dictionary
from lotledger.plans.master_sheets import import_dictionaries, import_templates
from lotledger.queries import dictionaries, loads
from lotledger.sinks.warehouse import Warehouse
from lotledger.sources.tables import SCHEMAS
from tests.builders import (
    LATER_RUN,
    RUN,
    Sheet,
    make_inbox,
    make_row,
    table,
    values,
    make_warehouse,
)
from tests.uploads import make_text_rows_xml, make_uploads_df, make_workbook


def make_data_workbook(*rows):
    return make_workbook({"Data": make_text_rows_xml(*rows)})


def look_up_developers(spark, warehouse, *cells):
    inbox = make_inbox(
        spark,
        Sheet("Office_A_1.csv", [make_row("One", Developer=cell) for cell in cells]),
    )
    conformed_df = conform_feed(MAIN_SECTOR, inbox, read_dictionary(warehouse))
    return [developer for _, developer in values(conformed_df, "row_no", "developer")]


def test_latest_valid_workbook_replaces_dictionary_domain(spark, tmp_path):
    header = ["Sector", "Raw_Developer", "Cleaned_Developer", "Update_Developer"]
    developers = [
        ["Main Sector", " Đất  Co", "Old", "New "],
        ["Ip", " ", "Blank"],
        ["Main Sector", "dat co", "Rival", " "],
    ]
    files = [
        (
            "Developer_Dictionary.xlsx",
            make_data_workbook(header, ["Ip", "stale", "Stale"]),
        ),
        ("Developer_Dictionary.XLSX", make_data_workbook(header, *developers)),
        ("Developer_Dictionary.xlsx", make_data_workbook(header)),
        (
            "Industry_Lv1_Dictionary.xlsx",
            make_data_workbook(["Raw_Industry_Lv1"], ["no value column"]),
        ),
        ("Industry_Lv1_Dictionary.xlsx", b"torn"),
        ("Industry_Lv1_Dictionary.csv", b"Raw_Industry_Lv1,Cleaned_Industry_Lv1\na,b"),
    ]
    entries = [
        ("Developer", "Main Sector", "gone", "Gone"),
        ("Industry_Lv1", None, " dệt", "Textile"),
    ]
    warehouse = make_warehouse(spark, tmp_path, entries=entries)
    for _ in range(2):
        stored_df = import_dictionaries(make_uploads_df(spark, files), warehouse, RUN)
        assert values(
            stored_df,
            "entry_id",
            "upload_id",
            "row_no",
            "raw_value",
            "cleaned_value",
            "last_update",
        ) == [
            (2, None, None, " dệt", "Textile", None),
            (3, 2, 1, "Dat Co", "New ", RUN.time),
            (17, 2, 3, "dat co", "Rival", None),
        ]
    assert set(values(warehouse.read("findings"), "file_id")) == {3, 4, 5}
    assert values(warehouse.read("edit_sheet_export"), "entry_id", "update_value") == [
        (3, None),
        (17, None),
    ]
    assert look_up_developers(spark, warehouse, "DAT CO", "gone") == ["New ", None]


def test_edits_to_exported_sheet_update_lookups(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        entries=[("Developer", "Main Sector", name, name) for name in "AB"],
    )
    dictionary_upkeep.apply_pending_edits("Developer", warehouse, RUN)
    exported_df = spark.read.csv(warehouse.folders("edit_sheet_export"), header=True)
    edited_df = exported_df.selectExpr(
        "entry_id", "if(raw_value = 'A', 'Renamed', ' ') AS update_value"
    )
    dictionary_upkeep.apply_pending_edits("Developer", warehouse, LATER_RUN, edited_df)
    assert look_up_developers(spark, warehouse, "a", "b") == ["Renamed", "B"]


def test_template_import_reads_max_lengths_from_matching_feed_sheet(spark, tmp_path):
    max_lengths = [
        ["column_name", "max_length"],
        ["Name", "1,000"],
        ["Name", "5"],
        ["City", "2.5"],
        ["Note", "-1"],
    ]
    sheets = {
        "HOTEL": make_text_rows_xml(*max_lengths),
        "OFFICE": make_text_rows_xml(*max_lengths, ["Huge", "2147483648"]),
    }
    files = [
        (
            "Template_OFFICE.xlsx",
            make_data_workbook(["Name", "", "City", "Note", "name", "Huge"]),
        ),
        ("Template_OFFICE.xlsx", make_data_workbook([""], ["below the header"])),
        ("Template_IP.xlsx", make_data_workbook(["Name"])),
        ("DataType.xlsx", make_workbook(sheets)),
        ("DataType.xlsx", b"torn"),
    ]
    existing_df = table(
        spark,
        SCHEMAS["template_columns"],
        [("OFFICE", 9, "Old", 1), ("HOTEL", 1, "Name", 7)],
    )
    warehouse = Warehouse(spark, str(tmp_path), {"template_columns": existing_df})
    for run in (RUN, LATER_RUN):
        stored_df = import_templates(make_uploads_df(spark, files), warehouse, run)
        assert values(stored_df, *stored_df.columns) == [
            ("HOTEL", 1, "Name", 7, None),
            ("IP", 1, "Name", None, 3),
            ("OFFICE", 1, "Name", 1000, 1),
            ("OFFICE", 3, "City", None, 1),
            ("OFFICE", 4, "Note", None, 1),
            ("OFFICE", 5, "name", None, 1),
            ("OFFICE", 6, "Huge", None, 1),
        ]
    assert set(values(warehouse.read("findings"), "file_id")) == {2, 5}
    assert import_templates(make_uploads_df(spark, []), warehouse, RUN).count() == 7
