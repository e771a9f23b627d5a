"""Foreign direct investment over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from lotledger.feeds.market import FOREIGN_INVESTMENT
from lotledger.operators.calendar import QUARTER_COLUMNS, join_calendar
from lotledger.operators.versions import current_rows

BREAKDOWNS = ("city", "nationality", "industry_lv1")


def compute_quarterly_inflows(
    registrations: DataFrame,
    calendar: DataFrame,
    breakdowns: Sequence[str] = BREAKDOWNS,
) -> DataFrame:
    """Sum registered and additional capital per quarter for each ``group_name`` of each ``breakdown`` column.

    ``registrations`` holds all stored versions; a reload supersedes only the dates it contains. Each group gets a
    running total, ``capital_to_date``, and a ``quarter_share`` when the quarter's total is positive.
    """
    current_df = current_rows(registrations, FOREIGN_INVESTMENT.control.current_per)
    nationality_columns = [
        name
        for name in ("nationality", "investor_nationality")
        if name in current_df.columns
    ]
    dated_df = join_calendar(
        current_df.withColumn("nationality", coalesce(*nationality_columns)), calendar
    )
    capital_df = dated_df.withColumn(
        "capital", _finite_or_zero("registered_fdi") + _finite_or_zero("additional_fdi")
    )
    unpivoted_df = capital_df.unpivot(
        [*QUARTER_COLUMNS, "capital"], list(breakdowns), "breakdown", "group_name"
    )
    totals_df = unpivoted_df.groupBy("breakdown", "group_name", *QUARTER_COLUMNS).agg(
        count("*").alias("registrations"), F.sum("capital").alias("capital")
    )
    quarter_total = F.sum("capital").over(
        Window.partitionBy("breakdown", *QUARTER_COLUMNS)
    )
    return totals_df.withColumns(
        {
            "capital_to_date": F.sum("capital").over(
                Window.partitionBy("breakdown", "group_name").orderBy(*QUARTER_COLUMNS)
            ),
            "quarter_share": when(quarter_total > 0, col("capital") / quarter_total),
        }
    )


def _finite_or_zero(column: str) -> Column:
    return expr(f"if(abs({column}) < double('inf'), {column}, 0)")
