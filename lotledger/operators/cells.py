"""Feed-agnostic transformations and checks for sheet cells and headers.

Each *sheet* row from ``Inbox.sheets`` holds its raw ``cells`` and its file's ``column_names`` as parallel arrays.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from lotledger.columns import FILE_LOCATION
from lotledger.functions import headers
from lotledger.functions.parsing import number
from lotledger.functions.text import clean, fold, spelling, title_case
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import broadcast_if_small

# Columns whose names contain one of these hold URLs or email addresses, which title casing would corrupt.
ADDRESS_COLUMNS = ("link", "image", "email")
# 2^14 HyperLogLog buckets give a standard error of 0.8 percent and use 8 KB per column.
_SKETCH_PRECISION = 14


def explode_cells(sheets: DataFrame) -> DataFrame:
    """Explode to one row per named column, with ``column_no``, ``column_name`` and raw ``cell`` (null if absent)."""
    # With a plain explode, the optimizer adds an empty-array filter that re-evaluates the header expression.
    exploded = sheets.select(
        "*", posexplode_outer("column_names").alias("_index", "column_name")
    )
    cells = exploded.withColumns(
        {"column_no": col("_index") + 1, "cell": get("cells", "_index")}
    )
    return cells.dropna(subset="column_name").drop("cells", "column_names", "_index")


def explode_cleaned_cells(sheets: DataFrame) -> DataFrame:
    """Return each named, non-null cell as ``cleaned`` (accents preserved) and ``folded`` (accents removed)."""
    cells = explode_cells(sheets).dropna(subset="cell")
    is_address = reduce(
        operator.or_,
        (col("column_name").contains(keyword) for keyword in ADDRESS_COLUMNS),
    )

    def normalize_case(text: Column) -> Column:
        return when(is_address, text).otherwise(title_case(text))

    cleaned = cells.withColumn("_clean", clean("cell")).withColumn(
        "cleaned", normalize_case(col("_clean"))
    )
    is_ascii = octet_length("_clean") == length("_clean")
    folded = when(is_ascii, col("cleaned")).otherwise(normalize_case(fold("_clean")))
    return cleaned.withColumn("folded", folded).drop("_clean")


def profile_columns(sheets: DataFrame) -> DataFrame:
    """Compute row count, missing count, maximum length and approximate distinct count per feed and column."""
    cells = explode_cells(sheets).withColumn("_spelling", spelling("cell"))
    return cells.groupBy("feed", "column_name").agg(
        count("*").alias("row_count"),
        count_if(isnull("_spelling")).alias("missing_count"),
        F.max(length("cell")).alias("longest"),
        hll_sketch_estimate(hll_sketch_agg("_spelling", _SKETCH_PRECISION)).alias(
            "distinct_values"
        ),
    )


def detect_coordinate_columns(files: DataFrame) -> DataFrame:
    """Return files with a latitude or longitude column, adding the names as ``lat_column`` and ``long_column``.

    If several columns match, the last without a dot is used, since exports give duplicates names like ``Latitude.1``.
    """

    def find_column(keyword: str) -> Column:
        matches = F.filter(
            array_distinct("column_names"), lambda name: name.contains(keyword)
        )
        unsuffixed = F.filter(matches, lambda name: ~name.contains("."))
        return when(size(matches) == 1, get(matches, 0)).otherwise(
            try_element_at(unsuffixed, lit(-1))
        )

    detected = struct(
        find_column("lat").alias("lat_column"), find_column("long").alias("long_column")
    )
    return files.select("*", inline(array(detected))).dropna(
        how="all", subset=["lat_column", "long_column"]
    )


def with_coordinates(sheets: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``, parsed from the columns found by ``detect_coordinate_columns``."""

    def parse_coordinate(name: str) -> Column:
        return number(
            get("cells", headers.find_column_position("column_names", col(name)) - 1)
        )

    return sheets.withColumns(
        {
            "latitude": parse_coordinate("lat_column"),
            "longitude": parse_coordinate("long_column"),
        }
    )


def explain_headers(files: DataFrame) -> DataFrame:
    """Return each raw header cell with its ``column_name`` and ``outcome``: unnamed, repeated, aliased or kept."""
    cells = files.withColumn("_written", headers.written_names("header_cells")).select(
        "file_id",
        "column_names",
        "_written",
        posexplode("header_cells").alias("_index", "header_cell"),
    )
    name = get("column_names", "_index")
    column_no = col("_index") + 1
    is_first_occurrence = (
        headers.find_column_position("column_names", name) == column_no
    )
    outcome = (
        when(name.isNull(), "unnamed")
        .when(~is_first_occurrence, "repeated")
        .when(name != lower(get("_written", "_index")), "aliased")
        .otherwise("kept")
    )
    return cells.select(
        "file_id",
        column_no.alias("column_no"),
        "header_cell",
        when(is_first_occurrence, name).alias("column_name"),
        outcome.alias("outcome"),
    )


def header_faults(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the positions where a file's header differs from its feed's template, including missing or extra columns.

    Unnamed cells are skipped. To detect outdated templates, matching is case-sensitive and aliases are not resolved.
    """
    entries = collect_set(struct(col("column_no").cast("int"), "header_name"))
    expected = templates.groupBy("feed").agg(
        map_from_entries(entries).alias("_expected")
    )
    actual = files.dropna(subset="header_cells").withColumn(
        "_actual", array_compact(headers.written_names("header_cells"))
    )
    joined = join_null_safe(
        actual, broadcast_if_small(expected, templates), "feed", "inner"
    )
    all_positions = array_union(
        transform("_actual", lambda _, index: index + 1), map_keys("_expected")
    )
    compared = joined.withColumn("column_no", explode(all_positions)).withColumns(
        {
            "actual_name": get("_actual", col("column_no") - 1),
            "expected_name": try_element_at("_expected", col("column_no")),
        }
    )
    return compared.filter(~equal_null("actual_name", "expected_name")).drop(
        "_actual", "_expected"
    )


def find_overlong_columns(sheets: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the count and maximum length of raw cells exceeding the template's ``max_length``, per file and column."""
    column_name = get(headers.column_names(array("header_name"), col("feed")), 0).alias(
        "column_name"
    )
    limits = (
        templates.groupBy("feed", column_name)
        .agg(F.min("max_length").alias("max_length"))
        .dropna()
    )
    feed_limits = limits.groupBy("feed").agg(
        map_from_entries(collect_list(struct("column_name", "max_length"))).alias(
            "_limits"
        ),
        F.min("max_length").alias("_least"),
    )
    # Explode only cells that exceed their limit. Most are within the feed's smallest limit and skip the map lookup.
    violations_sql = """zip_with(cells, column_names, (cell, name) -> if(
        octet_length(cell) > _least AND length(cell) > try_element_at(_limits, name),
        struct(name AS column_name, try_element_at(_limits, name) AS max_length, length(cell) AS _length), NULL))"""
    joined = join_null_safe(sheets, broadcast_if_small(feed_limits, templates), "feed")
    violations = joined.selectExpr(
        *FILE_LOCATION,
        "file_name",
        "sector",
        f"inline(array_compact({violations_sql}))",
    )
    by_column = violations.groupBy(
        *FILE_LOCATION, "file_name", "sector", "column_name", "max_length"
    )
    return by_column.agg(
        F.max("_length").alias("longest"), count("*").alias("rows_over")
    )
