"""The calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_format, floor, lit, quarter, year

from lotledger.operators.sizing import broadcast_if_small

QUARTER_COLUMNS = ("cal_year", "cal_quarter")


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day in the inclusive range, with its date key, year and quarter."""
    day = date_add(lit(start_date), col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1).select(
        date_format(day, "yyyyMMdd").cast("bigint").alias("date_key"),
        day.alias("cal_date"),
        year(day).alias("cal_year"),
        quarter(day).alias("cal_quarter"),
    )


def join_calendar(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add year and quarter by joining the calendar on ``date_key``. Use a left join to keep unmatched rows."""
    days = calendar.select("date_key", *QUARTER_COLUMNS)
    return df.join(broadcast_if_small(days, calendar), "date_key", how)


def quarter_number() -> Column:
    """Combine ``cal_year`` and ``cal_quarter`` into a sequential quarter number."""
    return col("cal_year") * 4 + col("cal_quarter") - 1


def split_quarter_number(number: Column) -> dict[str, Column]:
    """Invert ``quarter_number``, returning year and quarter expressions for ``withColumns``."""
    return {
        "cal_year": floor(number / 4).cast("int"),
        "cal_quarter": (number % 4 + 1).cast("int"),
    }
