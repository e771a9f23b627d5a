"""Fixed-point aggregates for model fitting. Floating-point sums would make predictions depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide

_FIXED_POINT_SCALE = 1 << 14


def fixed_point_sum(value: Column) -> Column:
    """Sum small values, such as logarithms, as integer multiples of 1/16384 so the result is order-independent."""
    return F.sum(rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def fixed_point_mean(value: Column) -> Column:
    """Return the mean based on ``fixed_point_sum``, or null if there are no non-null values."""
    return try_divide(fixed_point_sum(value), count(value))
