"""Estimate rents and prices.

The model is log-linear: log price is a project level plus a yearly sector trend. The trend is estimated within
projects, so changes in the project mix do not bias it. Projects with little history are shrunk toward their segment
(sector, city, grade and type), and small segments toward their sector.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from lotledger.models.fixed_point import fixed_point_mean, fixed_point_sum
from lotledger.models.outliers import impute_price_outliers
from lotledger.operators.calendar import join_calendar, quarter_number
from lotledger.operators.joins import join_null_safe
from lotledger.operators.skew import join_skewed
from lotledger.reports.market import current_facts
from lotledger.sinks.scratch import Scratch

_ATTRIBUTES = ("project_city_name", "project_grade", "project_type", "project_sub_type")
_SEGMENT_KEY = ("sector", *_ATTRIBUTES)
# Prior weights as pseudo-counts: a number of prices for the segment prior, and of projects for the sector prior.
_SEGMENT_PRIOR_WEIGHT = 0.25
_SECTOR_PRIOR_WEIGHT = 0.5
# Log prices are clamped to this magnitude so that every estimate is positive and finite.
_LOG_LIMIT = 700.0


def estimate_prices(
    facts: DataFrame,
    projects: DataFrame,
    calendar: DataFrame,
    first_year: int,
    scratch: Scratch,
) -> DataFrame:
    """Return an ``estimate`` for each current fact from ``first_year`` on, trained only on earlier positive prices.

    The estimate is null for sectors with no training data.
    """
    current = join_calendar(current_facts(facts), calendar).withColumn(
        "years", quarter_number() / 4 - first_year
    )
    observations = scratch.keep(
        current.select("surrogate_id", "sector", "project_key", "price", "years")
    )
    project_attrs = projects.select("project_key", *_ATTRIBUTES)
    training = impute_price_outliers(observations.filter("years < 0"), scratch)
    project_stats = scratch.keep(
        _compute_project_moments(training).join(project_attrs, "project_key", "left")
    )

    trend = coalesce(
        try_divide(
            fixed_point_sum(col("covariation")), fixed_point_sum(col("variation"))
        ),
        lit(0.0),
    )
    sector_stats = project_stats.groupBy("sector").agg(
        trend.alias("trend"), _centroid().alias("sector_centre")
    )
    segment_centroids = project_stats.groupBy(*_SEGMENT_KEY).agg(
        _centroid().alias("segment_centre")
    )
    project_centroids = project_stats.dropna(subset="project_key").select(
        "sector",
        "project_key",
        struct("years", "log_price", "weight").alias("own_centre"),
    )

    scoring_rows = join_skewed(
        observations.filter("years >= 0"), project_attrs, "project_key"
    )
    scoring_rows = join_skewed(
        scoring_rows, project_centroids, ["project_key", "sector"]
    )
    scoring_rows = join_null_safe(
        scoring_rows, scratch.keep(segment_centroids), _SEGMENT_KEY
    )
    scoring_rows = join_null_safe(scoring_rows, scratch.keep(sector_stats), "sector")
    segment_level = _shrink_toward_prior(
        _trend_adjusted_level("sector_centre"), "segment_centre", _SECTOR_PRIOR_WEIGHT
    )
    log_price = _shrink_toward_prior(
        segment_level, "own_centre", _SEGMENT_PRIOR_WEIGHT
    ) + col("trend") * col("years")
    estimate = exp(least(greatest(log_price, lit(-_LOG_LIMIT)), lit(_LOG_LIMIT)))
    return scoring_rows.select(
        "surrogate_id",
        "sector",
        "price",
        when(isnotnull("trend"), estimate).alias("estimate"),
    )


def _compute_project_moments(training: DataFrame) -> DataFrame:
    """Compute each project's price count, mean time, mean log price and the centered sums used to fit the trend."""
    years = col("years")
    log_price = log("price")
    count = F.count("*")
    return training.groupBy("sector", "project_key").agg(
        count.alias("weight"),
        fixed_point_mean(years).alias("years"),
        fixed_point_mean(log_price).alias("log_price"),
        (fixed_point_sum(years * years) - count * fixed_point_mean(years) ** 2).alias(
            "variation"
        ),
        (
            fixed_point_sum(years * log_price)
            - count * fixed_point_mean(years) * fixed_point_mean(log_price)
        ).alias("covariation"),
    )


def _centroid() -> Column:
    means = (fixed_point_mean(col(name)).alias(name) for name in ("years", "log_price"))
    return struct(*means, F.count("*").alias("weight"))


def _trend_adjusted_level(centroid_col: str) -> Column:
    """Extrapolate a centroid's mean log price along the trend to the start of the first estimated year."""
    return col(f"{centroid_col}.log_price") - col("trend") * col(
        f"{centroid_col}.years"
    )


def _shrink_toward_prior(
    prior: Column, centroid_col: str, prior_weight: float
) -> Column:
    weight = coalesce(f"{centroid_col}.weight", lit(0))
    return (
        coalesce(weight * _trend_adjusted_level(centroid_col), lit(0.0))
        + prior_weight * prior
    ) / (weight + prior_weight)
