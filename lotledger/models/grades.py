"""Predict a project's grade from its size and its price relative to the local market.

The classifier is Gaussian naive Bayes with a pooled variance per feature, fitted per sector. Projects are assigned to
folds by a hash of their key and predicted out-of-fold, so a stored grade is never validated by a model that was
trained on it. The models for all folds are fitted in a single aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from lotledger.feeds.market import UNRATED
from lotledger.feeds.sectors import GRADED_SECTOR_NAMES
from lotledger.models.fixed_point import fixed_point_mean, fixed_point_sum
from lotledger.models.outliers import impute_price_outliers
from lotledger.operators.joins import join_null_safe
from lotledger.reports.market import current_facts
from lotledger.sinks.scratch import Scratch

_FEATURES = ("relative_price", "log_stock")
# Weight of the sector prior when smoothing a city's price level, as an equivalent number of projects.
_SECTOR_PRIOR_WEIGHT = 2
_MIN_VARIANCE = 1e-3


def predict_grades(
    projects: DataFrame, facts: DataFrame, scratch: Scratch, n_folds: int = 10
) -> DataFrame:
    """Return a ``predicted_grade`` for each project that is in a graded sector and has a current, positive price.

    The prediction is null only if the other folds contain no graded project in the same sector.
    """
    features = _with_relative_price(
        scratch.keep(_get_priced_projects(projects, facts, scratch))
    )
    features = features.withColumn(
        "fold", pmod(xxhash64("project_key"), lit(n_folds)).cast("int")
    )
    score = log("examples") - sum(map(_squared_z_score, _FEATURES)) / 2
    candidates = join_null_safe(
        features, scratch.keep(_fit(features, n_folds)), ["sector", "fold"]
    )
    predicted_grade = max_by("grade", struct(score, "grade")).alias("predicted_grade")
    return candidates.groupBy("project_key", "sector", "project_grade").agg(
        predicted_grade
    )


def _get_priced_projects(
    projects: DataFrame, facts: DataFrame, scratch: Scratch
) -> DataFrame:
    facts_by_project = impute_price_outliers(current_facts(facts), scratch).groupBy(
        "project_key"
    )
    log_means = facts_by_project.agg(
        *(
            fixed_point_mean(log(name)).alias(f"log_{name}")
            for name in ("price", "stock")
        )
    )
    graded = projects.filter(col("sector").isin(*GRADED_SECTOR_NAMES))
    return graded.select(
        "project_key", "sector", "project_city_name", "project_grade"
    ).join(log_means, "project_key")


def _with_relative_price(projects: DataFrame) -> DataFrame:
    """Add the log price relative to the smoothed mean for the project's sector and city. Grades are not used."""
    city_totals = projects.groupBy("sector", "project_city_name").agg(
        fixed_point_sum(col("log_price")).alias("total"), F.count("*").alias("projects")
    )
    sector_window = Window.partitionBy("sector")
    sector_level = F.sum("total").over(sector_window) / F.sum("projects").over(
        sector_window
    )
    city_level = (col("total") + _SECTOR_PRIOR_WEIGHT * sector_level) / (
        col("projects") + _SECTOR_PRIOR_WEIGHT
    )
    market_levels = city_totals.select(
        "sector", "project_city_name", city_level.alias("level")
    )
    joined = join_null_safe(projects, market_levels, ["sector", "project_city_name"])
    return joined.withColumn("relative_price", col("log_price") - col("level"))


def _fit(features: DataFrame, n_folds: int) -> DataFrame:
    """Compute example counts and feature means and variances per sector, fold and grade, using only the other folds."""
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold"))
    training = features.filter(col("project_grade") != UNRATED).withColumn(
        "fold", explode(other_folds)
    )
    grade_stats = training.groupBy(
        "sector", "fold", col("project_grade").alias("grade")
    ).agg(
        F.count("*").alias("examples"),
        *(_compute_moments(col(name)).alias(f"{name}_fit") for name in _FEATURES),
    )
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    window = (
        Window.partitionBy("sector", "fold")
        .orderBy("grade")
        .rowsBetween(*unbounded_frame)
    )

    def pooled_variance(name: str) -> Column:
        variance = try_divide(
            F.sum(f"{name}_fit.scatter").over(window),
            F.sum(f"{name}_fit.count").over(window),
        )
        return greatest(variance, lit(_MIN_VARIANCE))

    return grade_stats.withColumns(
        {f"{name}_variance": pooled_variance(name) for name in _FEATURES}
    )


def _compute_moments(feature: Column) -> Column:
    count = F.count(feature)
    mean = fixed_point_mean(feature)
    sum_squared_deviations = fixed_point_sum(feature**2) - count * mean**2
    return struct(
        count.alias("count"),
        mean.alias("mean"),
        sum_squared_deviations.alias("scatter"),
    )


def _squared_z_score(name: str) -> Column:
    """Return the squared z-score against a grade's mean. A missing feature scores 0, so it favors no grade."""
    return coalesce(
        (col(name) - col(f"{name}_fit.mean")) ** 2 / col(f"{name}_variance"), lit(0.0)
    )
