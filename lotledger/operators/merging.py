"""Incremental aggregates for summary tables. Results do not depend on how the input is batched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lotledger.columns import ROW_ORDER
from lotledger.functions.measures import shared_measures

SERIES_POINT_KEY = ("city", "district", "indicator", "attribute_lv1", "date_key")


def to_series_points(indicator_df: DataFrame) -> DataFrame:
    """Convert each dated value to a partial aggregate. Null values are dropped so they never overwrite data."""
    report = struct(*ROW_ORDER, "indicator_value", "indicator_unit")
    return indicator_df.dropna(subset=["date_key", "indicator_value"]).select(
        *SERIES_POINT_KEY,
        report.alias("first"),
        report.alias("latest"),
        lit(1).cast("bigint").alias("reports")
    )


def combine_series_points(points: DataFrame) -> DataFrame:
    """Return the first and latest report in file order, and the report count, for each series point."""
    return points.groupBy(*SERIES_POINT_KEY).agg(
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
        F.sum("reports").alias("reports"),
    )


def to_file_totals(facts: DataFrame) -> DataFrame:
    """Convert each fact to a single-row partial aggregate of its file's totals."""
    return facts.withColumns(shared_measures(facts.columns)).selectExpr(
        "file_name",
        "import_date",
        "1L AS row_count",
        "coalesce(stock, 0) AS stock",
        "coalesce(taken, 0) AS taken",
        "0L AS superseded_rows",
    )


def combine_file_totals(totals: DataFrame) -> DataFrame:
    """Return the totals of each file's latest version and the row count of its superseded versions."""
    measure_cols = ("row_count", "stock", "taken")
    version_totals = totals.groupBy("file_name", "import_date").agg(
        *(F.sum(name).alias(name) for name in (*measure_cols, "superseded_rows"))
    )
    file_totals = version_totals.groupBy("file_name").agg(
        F.max(struct("import_date", *measure_cols)).alias("newest"),
        F.sum(col("row_count") + col("superseded_rows")).alias("all_rows"),
    )
    return file_totals.selectExpr(
        "file_name", "newest.*", "all_rows - newest.row_count AS superseded_rows"
    )
