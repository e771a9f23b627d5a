from pyspark.sql.functions import col, lit

from lotledger.feeds.market import MAIN_SECTOR
from lotledger.operators import sizing
from lotledger.operators.dictionaries import Dictionary, deduplicate_entries
from lotledger.plans import dictionary_upkeep
from lotledger.plans.review import validate_and_route_files
from tests.builders import (
    DICTIONARY_ENTRIES,
    LATER_RUN,
    RUN,
    Sheet,
    dictionary,
    make_inbox,
    make_row,
    table,
    values,
    make_warehouse,
)

CONFLICTING_ENTRIES = [
    ("City", "ignored", "hn", "X"),
    ("City", None, " HN", "Y"),
    ("Industry_Lv1", None, "dệt", "X"),
    ("Industry_Lv1", None, "DET", None),
    ("Type", "RETAIL", "mall", "Mall"),
    ("Type", "RETAIL", "Mall", "Mall"),
    ("Type", "VLTH", " ", "Blank"),
]


def test_deduplication_keeps_first_entry_except_in_workbook_domains(spark):
    deduplicated_df = deduplicate_entries(dictionary(spark, CONFLICTING_ENTRIES))
    assert values(
        deduplicated_df,
        "entry_id",
        "scope_name",
        "spelling",
        "cleaned_value",
        "entries",
        "conflicting",
    ) == [
        (1, None, "hn", "X", 2, True),
        (4, None, "det", None, 2, True),
        (5, "RETAIL", "mall", "Mall", 2, False),
    ]


def test_lookups_respect_scope_with_and_without_broadcast(spark, monkeypatch):
    df = table(
        spark,
        "sector string, spelling string",
        [("RETAIL", "mall"), ("VLTH", None), ("VLTH", "mall")],
    )
    for limit in (sizing.BROADCAST_LIMIT_BYTES, 0):
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", limit)
        result_df = Dictionary(dictionary(spark, CONFLICTING_ENTRIES)).look_up(
            df, "Type", col("spelling"), into="type"
        )
        assert values(result_df, "sector", "type") == [
            ("RETAIL", "Mall"),
            ("VLTH", None),
            ("VLTH", None),
        ]


def test_pending_edits_are_applied_once_and_only_in_their_domain(spark, tmp_path):
    entries = [
        ("Developer", "Ip", " Đất  Co", "Old", "New"),
        ("Developer", "Ip", " "),
        ("City", None, "Đà", "Old", "New"),
    ]
    warehouse = make_warehouse(spark, tmp_path, entries=entries)
    assert values(
        dictionary_upkeep.apply_pending_edits("Developer", warehouse, RUN), "edited"
    ) == [True]
    assert values(
        dictionary_upkeep.apply_pending_edits("Developer", warehouse, LATER_RUN),
        "edited",
    ) == [False]
    stored_df = warehouse.read("dictionary_entries")
    assert values(
        stored_df, "raw_value", "cleaned_value", "update_value", "last_update"
    ) == [("Dat Co", "New", None, RUN.time), ("Đà", "Old", "New", None)]
    assert values(warehouse.read("edit_sheet_export"), "entry_id", "update_value") == [
        (1, None)
    ]


def test_retry_adds_fuzzy_matches_and_accepts_resolved_files(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        entries=[*DICTIONARY_ENTRIES, ("Status", None, "Operatin", None)],
    )
    inbox = make_inbox(
        spark,
        Sheet(
            "Office_Typos_1.csv",
            [
                make_row("One", Project_City_Name="Lam Kheu"),
                make_row("Two", Project_Status="operatin"),
            ],
        ),
        Sheet(
            "Office_Far_1.csv",
            [
                make_row("One", Project_City_Name="Lam Kheu"),
                make_row("Two", Project_Status="Closed"),
            ],
        ),
        Sheet("Office_Good_1.csv", [make_row("One")]),
    )
    validate_and_route_files(MAIN_SECTOR, inbox, warehouse, RUN)
    outcomes_df = dictionary_upkeep.retry_rejects(MAIN_SECTOR, inbox, warehouse, RUN)

    assert values(
        outcomes_df,
        "file_id",
        "misses_before",
        "misses_after",
        "verdict",
        "rows_released",
    ) == [(1, 2, 0, "accepted", 2), (2, 2, 1, "misses", 0)]
    assert values(warehouse.read("rejected_rows"), "file_id") == [2, 2]
    assert values(warehouse.read("accepted_rows"), "file_id") == [1, 1, 3]
    assert values(
        validate_and_route_files(MAIN_SECTOR, inbox, warehouse, LATER_RUN),
        "file_id",
        "verdict",
    ) == [(1, "accepted"), (2, "misses"), (3, "accepted")]


def test_adding_corrected_proposals_resolves_lookup_misses(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    rows = [make_row("One", Developer="Đất  Co")]
    inbox = make_inbox(
        spark, Sheet("Office_A_1.csv", rows), Sheet("Hotel_A_1.csv", rows)
    )
    validate_and_route_files(MAIN_SECTOR, inbox, warehouse, RUN)
    proposed_df = dictionary_upkeep.propose_entries(MAIN_SECTOR, inbox, warehouse, RUN)
    assert values(proposed_df, "sector", "raw_value") == [
        ("HOTEL", "dat co"),
        ("OFFICE", "dat co"),
    ]

    dictionary_upkeep.add_entries(
        proposed_df.withColumn("cleaned_value", lit("Dat Company")), warehouse, RUN
    )
    added_df = warehouse.read("dictionary_entries").filter(
        col("entry_id") > len(DICTIONARY_ENTRIES)
    )
    assert values(added_df, "sector", "cleaned_value") == [
        ("Main Sector", "Dat Company")
    ]
    outcomes_df = dictionary_upkeep.retry_rejects(MAIN_SECTOR, inbox, warehouse, RUN)
    assert values(outcomes_df, "misses_before", "verdict") == [
        (0, "accepted"),
        (0, "accepted"),
    ]


def test_export_misses_rewrites_only_parts_with_removed_entries(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    table_name = "missing_values_export"

    def export(**cities: str) -> list[str]:
        sheets = (
            Sheet(f"Office_{area}_1.csv", [make_row("One", Project_City_Name=city)])
            for area, city in cities.items()
        )
        misses_df = dictionary_upkeep.export_misses(
            MAIN_SECTOR, make_inbox(spark, *sheets), warehouse, RUN
        )
        assert values(misses_df, "missing_value") == sorted(
            {*cities.values()} - {"Da Moc"}
        )
        return warehouse.parts(table_name)

    (first_part,) = export(North="atlantis", South="lemuria")
    retained_part, second_part = export(East="avalon")
    assert retained_part == first_part
    retained_part, third_part = export(South="Da Moc")
    assert (retained_part, values(warehouse.read(table_name), "missing_value")) == (
        second_part,
        ["atlantis", "avalon"],
    )

    warehouse.base["dictionary_entries"] = dictionary(
        spark, [*DICTIONARY_ENTRIES, ("City", None, "Avalon", "Da Moc")]
    )
    for _ in range(2):
        assert export(West="Da Moc")[:-1] == [third_part]
    assert values(warehouse.read(table_name), "missing_value") == ["atlantis"]
