"""Data quality and completeness checks on the inputs to the market reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    quarter,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    year,
)

from lotledger.columns import FACT_GRAIN, FACT_PRECEDENCE, ROW_KEY, VERSION
from lotledger.feeds.market import MAIN_SECTOR
from lotledger.functions.file_names import area
from lotledger.functions.measures import exact, shared_measures
from lotledger.functions.parsing import key_to_date
from lotledger.functions.text import has_value, match_form
from lotledger.operators import gate, keys
from lotledger.operators.calendar import (
    QUARTER_COLUMNS,
    join_calendar,
    quarter_number,
    split_quarter_number,
)
from lotledger.operators.conform import conform, read_fields
from lotledger.operators.dictionaries import Dictionary
from lotledger.operators.joins import join_null_safe
from lotledger.operators.numbering import number_rows
from lotledger.operators.skew import join_skewed
from lotledger.operators.versions import current_rows
from lotledger.reports.market import current_facts
from lotledger.sinks.scratch import Scratch


def double_counted(facts: DataFrame) -> DataFrame:
    """Find duplicate current facts per project and date, returning the ID to keep and the excess stock.

    Excess stock is the total minus the retained fact's stock. It uses exact decimal arithmetic, except for mistyped
    values of magnitude 1e18 or more, which are summed separately as doubles.
    """
    stock_parts = {
        "stock": exact(expr("if(abs(stock) < 1e18, stock, 0)")),
        "giant": expr("if(abs(stock) >= 1e18, stock, 0)"),
    }
    per_file_df = (
        current_facts(facts)
        .dropna(subset=FACT_GRAIN)
        .withColumns(stock_parts)
        .groupBy(*FACT_GRAIN, *VERSION)
        .agg(
            count("*").alias("rows"),
            F.max("surrogate_id").alias("surrogate_id"),
            *(F.sum(part).alias(f"all_{part}") for part in stock_parts),
            *(max_by(part, "surrogate_id").alias(part) for part in stock_parts),
        )
    )
    latest_fact = F.max(struct(*FACT_PRECEDENCE, *stock_parts))
    totals_df = per_file_df.groupBy(*FACT_GRAIN).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("file_count"),
        latest_fact["surrogate_id"].alias("keep_id"),
        sum(
            (F.sum(f"all_{part}") - latest_fact[part]).cast("double")
            for part in stock_parts
        ).alias("excess_stock"),
    )
    return totals_df.filter(col("row_count") > 1)


def broken_links(
    facts: DataFrame, projects: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each referential integrity ``fault`` in current facts: null or unknown project or date, or wrong city."""
    project_lookup_df = projects.selectExpr(
        "project_key", "project_city_name AS member_city", "true AS is_member"
    )
    joined_df = join_calendar(
        join_skewed(current_rows(facts), project_lookup_df, "project_key"),
        calendar,
        how="left",
    )
    is_same_city = equal_null("project_city_name", "member_city") | equal_null(
        match_form("project_city_name"), match_form("member_city")
    )
    project_error = (
        when(isnull("project_key"), "no_project")
        .when(isnull("is_member"), "unknown_project")
        .when(~is_same_city, "other_city")
    )
    date_error = when(isnull("date_key"), "no_date").when(
        isnull("cal_year"), "unknown_date"
    )
    errors = explode(array(project_error, date_error)).alias("fault")
    return joined_df.select("surrogate_id", errors, "file_name", *FACT_GRAIN).dropna(
        subset="fault"
    )


def summarize_stored_files(facts: DataFrame, projects: DataFrame) -> DataFrame:
    """Count versions, total rows, current rows and current rows with no matching project, per stored file.

    Facts are joined to the orphan keys rather than to the full dimension. As long as there are few orphan keys, this
    avoids shuffling the facts, regardless of the number of projects.
    """
    orphan_keys_df = join_null_safe(
        facts.select("project_key").distinct(),
        projects.select("project_key"),
        "project_key",
        "left_anti",
    )
    flagged_df = join_skewed(
        facts, orphan_keys_df.withColumn("is_stray", lit(True)), "project_key"
    )
    versions_df = flagged_df.groupBy(*VERSION).agg(
        count("*").alias("rows"), count("is_stray").alias("unkeyed")
    )
    return versions_df.groupBy("file_name").agg(
        count("*").alias("versions"),
        F.sum("rows").alias("total_rows"),
        max_by("rows", "import_date").alias("current_rows"),
        max_by("unkeyed", "import_date").alias("unkeyed_rows"),
    )


def cast_with_error_counts(raw_df: DataFrame) -> DataFrame:
    """Cast main-sector rows, adding the report date and a count of parse failures in ``unreadable_cells``.

    A failure is a populated date, launch year, coordinate, stock or taken cell that parses to null.
    """
    raw_measures = shared_measures(raw_df.columns)
    checked_cells = array(
        "date_key",
        "launch_year",
        "latitude",
        "longtitude",
        raw_measures["stock"],
        raw_measures["taken"],
    )
    typed_df = read_fields(
        raw_df,
        MAIN_SECTOR,
        size(F.filter(checked_cells, lambda cell: has_value(cell))).alias("_filled"),
    )
    dated_df = typed_df.withColumns(
        {**shared_measures(typed_df.columns), "report_date": key_to_date("date_key")}
    )
    typed_columns = (
        "report_date",
        "launch_year",
        "latitude",
        "longtitude",
        "stock",
        "taken",
    )
    derived_columns = {
        "report_year": year("report_date"),
        "report_quarter": quarter("report_date"),
        "unreadable_cells": col("_filled")
        - sum(isnotnull(name).cast("int") for name in typed_columns),
    }
    return dated_df.withColumns(derived_columns).drop("_filled")


def find_rows_missing_value(raw_df: DataFrame, column: str) -> DataFrame:
    """Return the typed main-sector rows where ``column`` is blank or a placeholder."""
    return read_fields(raw_df.filter(isnull(column) | ~has_value(column)), MAIN_SECTOR)


def find_duplicates_by_rule(
    raw_df: DataFrame, dictionary: Dictionary, scratch: Scratch
) -> DataFrame:
    """Return the main-sector rows duplicated by a later row in the same file, for each ``rule_name``.

    Single-period loads use the ``name`` rule and all other loads use ``scoped``. ``normalized`` compares date and
    natural key, so it also catches spelling variants that pass load validation and are then double counted.
    """
    feed = MAIN_SECTOR.reduced_to(*keys.NAMING_COLUMNS)
    keyed_df = keys.with_natural_key(
        conform(raw_df, feed, dictionary, col("sub_project_name").alias("raw_name"))
    )
    dedup_keys_df = scratch.keep(
        keyed_df.select(
            "file_id", "row_no", "raw_name", "repeat_key", "date_key", "natural_key"
        )
    )
    rules_sql = "'name', array(raw_name), 'scoped', repeat_key, 'normalized', array(string(date_key), natural_key)"
    rule_keys_df = dedup_keys_df.selectExpr(
        "file_id",
        "row_no",
        "raw_name",
        f"explode(map({rules_sql})) AS (rule_name, rule_key)",
    )
    duplicates_df = gate.find_duplicate_rows(rule_keys_df, ["rule_name", "rule_key"])
    return duplicates_df.selectExpr(
        "rule_name", "file_id", "row_no", "last_row_no", "raw_name AS sub_project_name"
    )


def list_new_project_rows(accepted_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the rows that would create a fully described project, numbered per sector by city and launch year."""
    new_projects_df = keys.find_new_project_rows(accepted_df)
    sort_columns = ("city", "launch_year", *ROW_KEY)
    report_df = new_projects_df.select(
        *ROW_KEY,
        "sector",
        *keys.PROJECT_DESCRIPTION_COLUMNS,
        "status",
        "developer",
        "date_key",
        "launch_year",
    )
    return number_rows(
        report_df, "report_line", sort_columns, scratch, within=["sector"]
    )


def find_submission_gaps(conformed_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the quarters with no accepted file between an area's first and last submission in a sector.

    ``conformed_df`` includes rows from both accepted and rejected files. ``reason`` is ``rejected`` or ``not_sent``.
    """
    file_quarters_df = (
        join_calendar(conformed_df, calendar)
        .select("file_id", quarter_number().alias("quarter"))
        .distinct()
    )
    validation_df = (
        gate.validate_files(conformed_df)
        .withColumn("area", area("file_name"))
        .dropna(subset="area")
    )
    submissions_df = file_quarters_df.join(validation_df, "file_id")
    is_accepted = col("verdict") == gate.ACCEPTED
    quarterly_df = submissions_df.groupBy("sector", "area", "quarter").agg(
        struct(
            bool_or(is_accepted).alias("usable"),
            count_if(~is_accepted).alias("rejected"),
        ).alias("files")
    )
    # The collected list is bounded: each area has at most one entry per calendar quarter.
    areas_df = quarterly_df.groupBy("sector", "area").agg(
        map_from_entries(collect_list(struct("quarter", "files"))).alias("sent"),
        sequence(F.min("quarter"), F.max("quarter")).alias("span"),
    )
    file_stats = try_element_at("sent", col("quarter"))
    gaps_df = areas_df.withColumn("quarter", explode("span")).filter(
        file_stats.isNull() | ~file_stats["usable"]
    )
    return gaps_df.withColumns(split_quarter_number(col("quarter"))).select(
        "sector",
        "area",
        *QUARTER_COLUMNS,
        coalesce(file_stats["rejected"], lit(0)).alias("rejected_files"),
        when(file_stats.isNull(), "not_sent").otherwise("rejected").alias("reason"),
    )
