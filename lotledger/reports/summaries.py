"""Quarterly summaries of the six main sectors, computed separately from the source files and from the warehouse.

All measures, including prices, are simple sums: they are control totals for reconciliation, not reportable metrics.
With ``exactly`` they are decimals, as ``reconcile`` requires, and are null only on overflow.
"""

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
)

from lotledger.columns import FILE_ORDER, VERSION
from lotledger.feeds.market import MAIN_SECTOR
from lotledger.feeds.sectors import MAIN_SECTOR_NAMES
from lotledger.functions.measures import (
    SHARED_MEASURES,
    exact_sum,
    shared_measures,
    strict_sum,
)
from lotledger.functions.text import spelling
from lotledger.operators.calendar import QUARTER_COLUMNS, join_calendar
from lotledger.operators.conform import read_fields
from lotledger.operators.dictionaries import Dictionary
from lotledger.operators.joins import join_null_safe
from lotledger.operators.skew import join_skewed
from lotledger.operators.versions import get_current_metrics, exclude_late_versions
from lotledger.sources.inbox import Inbox

SUMMED_MEASURES = (
    *SHARED_MEASURES,
    "total_supply",
    "available_units",
    "quarterly_sales",
    "unit_primary_price",
    "occupancy",
)
MARKET_KEY = ("sector", "city", *QUARTER_COLUMNS)


@dataclass(frozen=True)
class Scope:
    """Filter criteria for a market segment. A field left as None matches any value."""

    sector: str | None = None
    city: str | None = None
    cal_year: int | None = None
    cal_quarter: int | None = None


def _sum_measures(exactly: bool) -> list[Column]:
    return [
        (exact_sum if exactly else F.sum)(col(name)).alias(name)
        for name in SUMMED_MEASURES
    ]


def summarize_files(
    inbox: Inbox, dictionary: Dictionary, exactly: bool = False
) -> DataFrame:
    """Return one summary row per main-sector file, accepted or not, aggregating its rows with a non-null ``form``.

    The date comes from the first such row, and the city is looked up from the area in the file name.
    """
    records_df = read_fields(inbox.rows(MAIN_SECTOR).dropna(subset="form"), MAIN_SECTOR)
    summaries_df = (
        records_df.withColumns(shared_measures(records_df.columns))
        .groupBy("file_id")
        .agg(
            min_by("date_key", "row_no").alias("date_key"),
            count("*").alias("record_count"),
            *_sum_measures(exactly),
        )
    )
    files_df = inbox.files.select(
        "file_id", "file_date", "sector", "area", "modified_at", "modified_by"
    )
    city_lookup_key = spelling(regexp_replace("area", r"[0-9]+\z", ""))
    return dictionary.look_up(
        files_df.join(summaries_df, "file_id"), "City", city_lookup_key, into="city"
    )


def get_latest_submissions(file_summaries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest file's summary and the ``submissions`` count for each sector, area and quarter."""
    with_calendar_df = join_calendar(file_summaries.dropna(subset="city"), calendar)
    latest = max_by(
        struct("file_id", "city", "record_count", *SUMMED_MEASURES), struct(*FILE_ORDER)
    )
    agg_df = with_calendar_df.groupBy("sector", "area", *QUARTER_COLUMNS).agg(
        latest.alias("newest"), count("*").alias("submissions")
    )
    return agg_df.select("sector", "area", *QUARTER_COLUMNS, "submissions", "newest.*")


def summarize_market(
    facts: DataFrame, projects: DataFrame, calendar: DataFrame, exactly: bool = False
) -> DataFrame:
    """Aggregate the current main-sector facts by sector, project city and quarter.

    All versions are pre-aggregated, so only their sums are shuffled to find the current ones.
    """
    cities_df = projects.selectExpr(
        "project_key", "project_city_name AS city", "true AS is_member"
    )
    measures_df = (
        exclude_late_versions(facts)
        .withColumns(shared_measures(facts.columns))
        .drop("city")
    )
    joined_df = join_skewed(measures_df, cities_df, "project_key")
    per_version_df = joined_df.groupBy(
        *VERSION, "sector", "is_member", "city", "date_key"
    ).agg(count("*").alias("record_count"), *_sum_measures(exactly))
    main_sector_df = get_current_metrics(per_version_df).filter(
        col("is_member") & col("sector").isin(*MAIN_SECTOR_NAMES)
    )
    sums = (
        (strict_sum if exactly else F.sum)(col(name)).alias(name)
        for name in ("record_count", *SUMMED_MEASURES)
    )
    return join_calendar(main_sector_df, calendar).groupBy(*MARKET_KEY).agg(*sums)


def filter_by_scopes(summary: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Return the rows that match at least one scope, using a simple filter that allows predicate pushdown."""

    def build_predicate(scope: Scope) -> Column:
        conditions = [
            col(name) == value
            for name, value in asdict(scope).items()
            if value is not None
        ]
        return reduce(operator.and_, conditions, lit(True))

    return summary.filter(
        reduce(operator.or_, map(build_predicate, scopes), lit(False))
    )


def reconcile(market_summary: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compare each market summary row, to four decimal places, with the summed latest submissions of its city's areas.

    A sum that overflowed on either side counts as a mismatch.
    """
    metrics = ("record_count", *SUMMED_MEASURES)
    file_totals_df = submissions.groupBy(*MARKET_KEY).agg(
        *(strict_sum(col(name)).alias(f"file_{name}") for name in metrics)
    )
    match_conditions = [
        expr(f"coalesce(round({name}, 4) = round(file_{name}, 4), false)")
        for name in metrics
    ]
    return join_null_safe(market_summary, file_totals_df, MARKET_KEY).select(
        *MARKET_KEY,
        col("record_count").alias("stored_records"),
        col("file_record_count").alias("file_records"),
        reduce(operator.and_, match_conditions).alias("is_match"),
    )
