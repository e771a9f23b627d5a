"""Market report queries and models for estimating missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotledger.columns import FACT_GRAIN
from lotledger.feeds.market import FOREIGN_INVESTMENT, TENANT
from lotledger.models import grades, prices
from lotledger.models.outliers import flag_price_outliers
from lotledger.operators import gate
from lotledger.plans import indicators
from lotledger.plans.history import History
from lotledger.queries.trial import Sandbox
from lotledger.reports import investment, market, summaries
from lotledger.reports.summaries import Scope

MONITORED_SCOPES = (
    Scope(sector="OFFICE", cal_year=2023),
    Scope(city="Lam Khue", cal_quarter=4),
    Scope(sector="HOTEL", city="Bach Dien", cal_year=2022, cal_quarter=1),
    Scope(cal_year=2023, cal_quarter=4),
)


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply, take-up and price per sector, city and quarter, with QoQ and YoY price ratios."""
    sandbox = Sandbox(spark, data_dir)
    return market.market_trends(sandbox.facts, sandbox.projects, sandbox.calendar)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the six main sectors by city and quarter."""
    sandbox = Sandbox(spark, data_dir)
    return summaries.summarize_market(sandbox.facts, sandbox.projects, sandbox.calendar)


def scope_filter(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope] = MONITORED_SCOPES
) -> DataFrame:
    """Filter the market summary to the given sectors, cities and periods."""
    return summaries.filter_by_scopes(market_summary(spark, data_dir), scopes)


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price percentiles per sector, city and year, as a baseline for spotting mistyped prices."""
    sandbox = Sandbox(spark, data_dir)
    return market.price_bands(sandbox.facts, sandbox.calendar)


def mistyped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current facts whose price is orders of magnitude from the sector norm and needs correcting."""
    sandbox = Sandbox(spark, data_dir)
    flagged_df = flag_price_outliers(
        market.current_facts(sandbox.facts).filter("price > 0"), sandbox.scratch
    )
    return flagged_df.filter("is_mistyped").select(
        "surrogate_id", "file_name", "sector", *FACT_GRAIN, "price"
    )


def project_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's status periods and flag stale statuses in the dimension."""
    sandbox = Sandbox(spark, data_dir)
    return market.status_spells(sandbox.facts, sandbox.projects, sandbox.calendar)


def fdi_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly foreign investment by city, nationality and industry, with shares and running totals."""
    sandbox = Sandbox(spark, data_dir)
    return investment.compute_quarterly_inflows(
        History.of(FOREIGN_INVESTMENT, sandbox.warehouse).current(), sandbox.calendar
    )


def park_tenancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tenants' acquired area with their park's leased land, using the latest accepted list per file stem."""
    sandbox = Sandbox(spark, data_dir)
    feed = TENANT.reduced_to(
        "sub_project_name", "project_sub_type", "nationality", "acquired_area"
    )
    tenants_df = sandbox.scratch.keep(sandbox.conformed(feed))
    latest_files_df = gate.get_latest_files(
        gate.get_accepted_files(gate.validate_files(tenants_df))
    )
    return market.summarize_park_tenancy(
        gate.filter_by_file_id(tenants_df, latest_files_df),
        sandbox.projects,
        sandbox.facts,
        sandbox.scratch,
    )


def macro_current_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the indicator files into one time series per location and indicator, keeping the latest values."""
    sandbox = Sandbox(spark, data_dir)
    indicators.merge_indicator_files(sandbox.inbox, sandbox.warehouse, sandbox.run)
    return indicators.read_current_series(sandbox.warehouse)


def estimate_prices(
    spark: SparkSession, data_dir: str, first_year: int = 2024
) -> DataFrame:
    """Return the predicted and reported price of each recent fact, using a model trained on earlier years."""
    sandbox = Sandbox(spark, data_dir)
    return prices.estimate_prices(
        sandbox.facts, sandbox.projects, sandbox.calendar, first_year, sandbox.scratch
    )


def predict_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each priced project's grade from its price, size and city, and return it with the stored grade."""
    sandbox = Sandbox(spark, data_dir)
    return grades.predict_grades(sandbox.projects, sandbox.facts, sandbox.scratch)
