"""Market reports computed from current facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from lotledger.columns import FACT_GRAIN, FACT_PRECEDENCE
from lotledger.feeds.sectors import INDUSTRIAL_PARK
from lotledger.functions.measures import SHARED_MEASURES, shared_measures
from lotledger.functions.text import match_form
from lotledger.operators import keys
from lotledger.operators.calendar import QUARTER_COLUMNS, join_calendar, quarter_number
from lotledger.operators.joins import join_null_safe, last_per_group
from lotledger.operators.versions import current_rows
from lotledger.sinks.scratch import Scratch

# The rank error of a percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 1000


def current_facts(facts: DataFrame) -> DataFrame:
    """Return the current facts with ``stock``, ``taken`` and ``price`` columns added."""
    return current_rows(facts).withColumns(shared_measures(facts.columns))


def with_member_city(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``city`` from the project dimension, dropping rows with no matching project."""
    return df.join(
        projects.select("project_key", col("project_city_name").alias("city")),
        "project_key",
    )


def market_trends(
    facts: DataFrame, projects: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute supply, take-up and stock-weighted price per sector, city and quarter, with QoQ and YoY price ratios.

    Only the latest fact per project and quarter is used, so renamed files and duplicate rows do not inflate totals.
    """
    precedence = ("date_key", *FACT_PRECEDENCE)
    dated_df = join_calendar(
        current_facts(facts).select(
            "project_key", *precedence, "sector", *SHARED_MEASURES
        ),
        calendar,
    )
    latest_df = with_member_city(
        last_per_group(dated_df, ["project_key", *QUARTER_COLUMNS], precedence),
        projects,
    )
    stock = col("stock")

    def divide_by_stock(amount: Column) -> Column:
        is_valid = (stock > 0) & amount.isNotNull()
        return try_divide(F.sum(when(is_valid, amount)), F.sum(when(is_valid, stock)))

    quarterly_df = latest_df.groupBy("sector", "city", *QUARTER_COLUMNS).agg(
        count("*").alias("project_count"),
        F.sum(stock).alias("stock"),
        divide_by_stock(col("taken")).alias("take_up"),
        divide_by_stock(col("price") * stock).alias("price"),
    )

    def compute_price_ratio(lag_quarters: int) -> Column:
        lag_window = (
            Window.partitionBy("sector", "city")
            .orderBy("_quarter")
            .rangeBetween(-lag_quarters, -lag_quarters)
        )
        return try_divide("price", F.max("price").over(lag_window))

    price_ratios = {
        "price_vs_quarter": compute_price_ratio(1),
        "price_vs_year": compute_price_ratio(4),
    }
    return (
        quarterly_df.withColumn("_quarter", quarter_number())
        .withColumns(price_ratios)
        .drop("_quarter")
    )


def price_bands(
    facts: DataFrame, calendar: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate price percentiles (``p10``, ``p50``...) per sector, city and year, without interpolation."""
    priced_df = join_calendar(current_facts(facts).dropna(subset="price"), calendar)
    percentiles_df = priced_df.groupBy(
        "sector", col("project_city_name").alias("city"), "cal_year"
    ).agg(
        count("*").alias("row_count"),
        percentile_approx(
            "price", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
        ).alias("_prices"),
    )
    percentile_columns = {
        f"p{percent}": get("_prices", index) for index, percent in enumerate(percents)
    }
    return percentiles_df.withColumns(percentile_columns).drop("_prices")


def status_spells(
    facts: DataFrame, projects: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Collapse each project's consecutive reports with the same status into validity periods.

    On the latest period, ``outdated`` flags a different status in the dimension. Facts are deduplicated to one report
    per project and calendar day before the window is applied.
    """
    status_facts_df = current_rows(facts).filter(
        isnotnull("project_key") & isnotnull(match_form("project_status"))
    )
    dated_df = join_calendar(status_facts_df, calendar).select(
        *FACT_GRAIN, *FACT_PRECEDENCE, "project_status"
    )
    reports_df = last_per_group(dated_df, FACT_GRAIN, FACT_PRECEDENCE).withColumn(
        "state", match_form("project_status")
    )
    project_window = Window.partitionBy("project_key").orderBy("date_key")
    changes_df = reports_df.withColumn(
        "is_change", ~lag("state").over(project_window).eqNullSafe(col("state"))
    )
    periods_df = (
        changes_df.withColumn("spell", count_if("is_change").over(project_window))
        .groupBy("project_key", "spell")
        .agg(
            F.min("date_key").alias("valid_from"),
            F.max("date_key").alias("last_seen"),
            min_by("project_status", "date_key").alias("status"),
            count("*").alias("reports"),
        )
    )
    history_df = periods_df.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy("project_key").orderBy("spell")),
    )
    is_outdated = when(
        isnull("valid_to"),
        ~equal_null(match_form("current_status"), match_form("status")),
    )
    return history_df.join(
        projects.select("project_key", "current_status"), "project_key"
    ).select(
        "project_key",
        "valid_from",
        "valid_to",
        "last_seen",
        "status",
        "reports",
        is_outdated.alias("outdated"),
    )


def summarize_park_tenancy(
    tenants: DataFrame, projects: DataFrame, facts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compare tenants' total acquired area with the reported leased land, per park and date.

    Tenants of parks missing from the dimension are grouped under a null ``project_key``.
    """
    keyed_tenants_df = keys.with_known_key(
        tenants.withColumn("sector", lit(INDUSTRIAL_PARK.name)), projects
    )
    tenant_totals_df = keyed_tenants_df.groupBy(
        col("known_key").alias("project_key"), "date_key"
    ).agg(
        count("*").alias("tenant_rows"),
        count_distinct("nationality").alias("nationalities"),
        F.sum("acquired_area").alias("acquired_area"),
    )
    tenancy_df = scratch.keep(tenant_totals_df)
    park_facts_df = join_null_safe(
        current_rows(facts).dropna(subset=FACT_GRAIN),
        tenancy_df,
        FACT_GRAIN,
        "left_semi",
    )
    leased_df = park_facts_df.groupBy(*FACT_GRAIN).agg(
        max_by(INDUSTRIAL_PARK.taken, struct(*FACT_PRECEDENCE)).alias("leased_land")
    )
    return join_null_safe(tenancy_df, leased_df, FACT_GRAIN)
