"""Detect prices that are off by orders of magnitude, e.g. when a decimal comma is parsed as a thousands separator."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, log

from lotledger.models.fixed_point import fixed_point_mean
from lotledger.operators.joins import join_null_safe
from lotledger.sinks.scratch import Scratch

# Valid prices are assumed to be within this factor of their sector's typical price, in either direction.
OUTLIER_FACTOR = 25


def flag_price_outliers(prices: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``typical_price``, the sector's geometric mean price, and the outlier flag ``is_mistyped``.

    All prices must be positive.
    """
    sector_means = prices.groupBy("sector").agg(
        exp(fixed_point_mean(log("price"))).alias("typical_price")
    )
    is_outlier = F.abs(log("price") - log("typical_price")) > math.log(OUTLIER_FACTOR)
    return join_null_safe(prices, scratch.keep(sector_means), "sector").withColumn(
        "is_mistyped", is_outlier
    )


def impute_price_outliers(facts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return rows with a positive price for model training, replacing outliers with the sector's typical price."""
    flagged = flag_price_outliers(facts.filter("price > 0"), scratch)
    return flagged.withColumn(
        "price", expr("if(is_mistyped, typical_price, price)")
    ).select(facts.columns)
