"""Tests for cell, header and file name expressions. The malformed cell values are synthetic."""

import unicodedata
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_contains, col, concat, lit

from lotledger.functions import file_names, headers, parsing, text
from lotledger.functions.measures import control_total
from tests.builders import table

NFD_TEXT = unicodedata.normalize("NFD", "Đà Nẵng")
PLACEHOLDERS = (
    "",
    "  ",
    "n/a",
    " -   ",
    "$-",
    "0",
    "0.0",
    "#DIV/0!",
    "false",
    "NONE",
    "nan",
    None,
)

CASES = [
    (
        text.tidy,
        {
            "  a \n\tb c ": "a b c",
            "a b": "a b",
            " \n": None,
            "": None,
            None: None,
            "0": "0",
        },
    ),
    (
        text.clean,
        {
            "12.0": "12",
            "-3.0": "-3",
            "1.50": "1.50",
            "v1.0": "v1.0",
            "0.00": "0.00",
            "Nam": "Nam",
            "–": "–",
        },
    ),
    (text.clean, dict.fromkeys(PLACEHOLDERS)),
    (
        lambda cell: text.clean(cell, keep_zero=True),
        {"0": "0", " 0.0 ": "0", "n/a": None},
    ),
    (
        text.fold,
        {
            "Đà Nẵng": "Da Nang",
            NFD_TEXT: "Da Nang",
            "“a–b’s”": '"a-b\'s"',
            "明苑 й ø": "明苑 й ø",
        },
    ),
    (
        text.title_case,
        {
            "o'neil 2b": "O'Neil 2B",
            "RỊA-VŨNG  tàu": "Rịa-Vũng  Tàu",
            "àn": "ÀN",
            None: None,
        },
    ),
    (
        text.label,
        {"  bà rịa-vũng \n tàu ": "Ba Ria-Vung Tau", NFD_TEXT: "Da Nang", "NULL": None},
    ),
    (text.address, {" https://a.example/Ảnh.PNG ": "https://a.example/Anh.PNG"}),
    (text.match_form, {" ĐÀ  Nẵng": "da nang", "N/A": "n/a"}),
    (
        parsing.number,
        {
            "1,234.5": 1234.5,
            "1,5": 15.0,
            " -.5e1 ": -5.0,
            "7.": 7.0,
            "0.00": 0.0,
            "1e308": 1e308,
        },
    ),
    (
        parsing.number,
        dict.fromkeys(
            ["85%", "2F", "1d", "1_0", "1 2", "Infinity", "1e400", ".", ",", "٣"]
        ),
    ),
    (parsing.number, dict.fromkeys(PLACEHOLDERS)),
    (
        lambda cell: parsing.number(cell, keep_zero=True),
        {"0": 0.0, "0.0": 0.0, "-": None},
    ),
    (
        parsing.integer,
        {
            "2,013": 2013,
            "2013.0": 2013,
            "-7": -7,
            "2.5": None,
            "0": None,
            "1234567890": None,
        },
    ),
    (parsing.year, {" 2013.0": 2013, "2,013": None, "13": None}),
    (
        parsing.date_key,
        {
            "20230331.0": 20230331,
            "20230231": 20230231,
            "2023-03-31": None,
            "202303311": None,
        },
    ),
    (
        parsing.key_to_date,
        {"20240229": date(2024, 2, 29), "20230229": None, "20231301": None, None: None},
    ),
    (
        parsing.iso_date,
        {
            " 2024-02-29 10:00": date(2024, 2, 29),
            "2023-02-29": None,
            "29/02/2024": None,
        },
    ),
    (file_names.stem, {"Office_X_1.v2.xlsx": "Office_X_1", "README": "README"}),
    (file_names.extension, {"a.v2.XLSX": "xlsx", "README": None}),
    (
        file_names.feed,
        {
            "apt_X": "APARTMENT",
            "Sa": "SERVICED_APARTMENT",
            "ip_TENANT_X": "TENANT",
            "PM_APT": "PM",
        },
    ),
    (
        file_names.sector,
        {
            "PM_APT_X_1": "APARTMENT",
            "Update_IP_X": "IP",
            "Rekey": None,
            "Hotel_X": "HOTEL",
        },
    ),
    (file_names.area, {"PM_APT_X1_20220930": "X1", "Commune": None}),
    (
        file_names.name_date,
        {
            "A_20220930": 20220930,
            "A_2022093": None,
            "A_20220930 (1)": None,
            "A_20220930\n": None,
        },
    ),
]


def applied(spark, function, cells) -> list:
    df = table(spark, "cell string", [(cell,) for cell in cells])
    return [value for (value,) in df.select(function("cell")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"), CASES, ids=[function.__name__ for function, _ in CASES]
)
def test_expressions_return_expected_values(spark, function, cases):
    assert dict(zip(cases, applied(spark, function, cases), strict=True)) == cases


@settings(max_examples=15, deadline=None, database=None)
@given(
    cells=st.lists(
        st.text("abZ đĐẵỨ'-.2(́ \n明", max_size=12), min_size=20, max_size=40
    )
)
def test_text_normalization_matches_python_string_methods(spark, cells):
    assert applied(spark, text.title_case, cells) == [cell.title() for cell in cells]
    assert applied(spark, text.tidy, cells) == [
        " ".join(cell.split()) or None for cell in cells
    ]


def test_fast_path_matches_full_normalization(spark):
    fragments = (
        "",
        "A",
        "b",
        "Đà",
        "ẵ",
        "Ø",
        "ß",
        "Ǆ",
        "İ",
        "Σ",
        "\u0301",
        " ",
        "\t",
        "'",
        "0",
        "12",
        ".0",
        "-",
        "Na",
    )
    cells_df = table(
        spark,
        "cell string",
        [("".join(parts),) for parts in product(fragments, repeat=3)],
    )
    padded = concat(lit(" "), "cell")
    expression_pairs = (
        (text.clean("cell"), text.clean(padded)),
        (text.clean("cell", keep_zero=True), text.clean(padded, keep_zero=True)),
        (text.label("cell"), text.title_case(text.fold(text.clean(padded)))),
        (text.accented_label("cell"), text.title_case(text.clean(padded))),
        (parsing.number("cell"), parsing.number(padded)),
    )
    equality_checks = array(
        *(fast_path.eqNullSafe(slow_path) for fast_path, slow_path in expression_pairs)
    )
    assert cells_df.filter(array_contains(equality_checks, False)).collect() == []


def test_long_cells_are_not_truncated(spark):
    long_text = "ghi chú " * 20_000
    padding = " " * 100_000
    assert applied(spark, text.label, [long_text, f"{padding}x{padding}y"]) == [
        ("Ghi Chu " * 20_000).strip(),
        "X Y",
    ]
    assert applied(
        spark, parsing.number, ["1," * 50_000 + "x", f"{padding}1{padding}"]
    ) == [None, 1.0]


def test_column_names_remove_whitespace_and_resolve_aliases(spark):
    header = [
        "Date _Key",
        "Unnamed: 1",
        None,
        " ",
        "REV_PAR",
        "Industry_lv_2",
        "Project_Type",
        "date_key",
    ]
    files_df = table(
        spark, "feed string, header array<string>", [("HOTEL", header), ("IP", header)]
    )
    names_df = files_df.select(
        headers.column_names("header", col("feed")).alias("names")
    )
    hotel_columns, park_columns = (
        names
        for (names,) in names_df.select(headers.mask_duplicate_names("names")).collect()
    )
    assert hotel_columns == [
        "date_key",
        None,
        None,
        None,
        "rev_pau",
        "industry_lv2",
        "sub_project_type",
        None,
    ]
    assert park_columns[6] == "project_type"


@pytest.mark.parametrize(
    ("summands", "total"),
    [
        ([1.6, 1.3, None], 2),
        ([0.1] * 10, 1),
        ([-1.6, -1.3], -2),
        ([None], 0),
        ([1e300, 1.0], None),
        ([2e21, -2e21, 5.0], 5),
        ([9e31, 9e31], None),
    ],
)
def test_control_total_is_exact_and_truncated_toward_zero(spark, summands, total):
    df = table(spark, "value double", [(value,) for value in summands])
    assert df.agg(control_total(col("value"))).first()[0] == total
