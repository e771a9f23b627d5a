"""Control metrics: record counts and totals used to reconcile source files with the warehouse."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from lotledger.columns import FILE_COLUMNS, VERSION
from lotledger.feeds.sectors import CONTROL_MEASURES, SECTORS
from lotledger.feeds.spec import ControlTotalSpec
from lotledger.functions.measures import control_total, shared_measures
from lotledger.operators.calendar import join_calendar
from lotledger.operators.versions import get_current_metrics, exclude_late_versions

METRICS = ("num_record", *CONTROL_MEASURES)
# Measure columns used to compute control totals.
TOTALLED_COLUMNS = {
    getattr(sector, name, name) for sector in SECTORS for name in sector.controls
}


def _is_control_measure(measure: str) -> Column:
    return col("sector").isin(
        [sector.name for sector in SECTORS if measure in sector.controls]
    )


def _has_overflowed(metric: str) -> Column:
    return (
        _is_control_measure(metric) & isnull(metric)
        if metric in CONTROL_MEASURES
        else lit(False)
    )


def _sum_control_measures() -> list[Column]:
    """Return a sum expression for each control measure, null for sectors that do not use it as a control."""
    return [
        when(_is_control_measure(name), control_total(col(name))).alias(name)
        for name in CONTROL_MEASURES
    ]


def _aggregate_metrics(
    rows: DataFrame, group_cols: Sequence[str], control: ControlTotalSpec
) -> DataFrame:
    city = col("city") if control.by_city else lit(None).cast("string").alias("city")
    with_measures = (
        rows.withColumns(shared_measures(rows.columns)) if control.totals else rows
    )
    aggs = [
        count(control.counted or "*").alias("num_record"),
        *(_sum_control_measures() if control.totals else []),
    ]
    return with_measures.groupBy(*group_cols, city, "date_key").agg(*aggs)


def compute_file_metrics(rows: DataFrame, control: ControlTotalSpec) -> DataFrame:
    """Compute control metrics for conformed rows by file, city and date. Null keys form their own groups."""
    return _aggregate_metrics(rows, FILE_COLUMNS, control)


def find_overflows(file_metrics: DataFrame) -> DataFrame:
    """Return one row per overflowed ``metric`` in the output of ``compute_file_metrics``, which must include totals."""
    overflowed_metrics = array(
        *(when(_has_overflowed(name), name) for name in CONTROL_MEASURES)
    )
    return file_metrics.withColumn("metric", explode(array_compact(overflowed_metrics)))


def compute_stored_metrics(
    table: DataFrame, calendar: DataFrame, control: ControlTotalSpec
) -> DataFrame:
    """Compute control metrics for each file stem's current version by city and calendar day, plus sector for totals.

    Every stored row is counted. All versions are aggregated first, so selecting the current version shuffles only the
    aggregates rather than the underlying rows.
    """
    rows = exclude_late_versions(table).withColumnRenamed("project_city_name", "city")
    per_version = _aggregate_metrics(
        rows,
        (*VERSION, "sector") if control.totals else VERSION,
        replace(control, counted=None),
    )
    current_metrics = get_current_metrics(per_version, control.current_per)
    return join_calendar(current_metrics, calendar).select(
        per_version.drop("import_date").columns
    )


def compare_metrics(
    file_metrics: DataFrame,
    stored_metrics: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Reconcile file metrics with stored metrics, returning one row per group and metric present on either side.

    Groups are matched on ``keys`` using null-safe equality, and finer-grained metrics are rolled up. ``outcome`` is
    ``equal``, ``different``, ``file_only``, ``stored_only``, or ``overflow`` if a total is too large to represent.
    """
    tagged_dfs = [
        df.select(*keys, *metrics, lit(is_stored).alias("_stored"))
        for df, is_stored in ((file_metrics, False), (stored_metrics, True))
    ]
    metric_pairs = [
        struct(
            lit(metric).alias("metric"),
            F.sum(when(~col("_stored"), col(metric))).alias("file_value"),
            F.sum(when(col("_stored"), col(metric))).alias("stored_value"),
            bool_or(_has_overflowed(metric)).alias("_overflow"),
        )
        for metric in metrics
    ]
    grouped = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy(*keys)
        .agg(array(*metric_pairs).alias("_pairs"))
    )
    unpivoted = grouped.select(*keys, inline("_pairs")).filter(
        "_overflow OR nvl(file_value, stored_value) IS NOT NULL"
    )
    outcome = (
        when(col("_overflow"), "overflow")
        .when(isnull("stored_value"), "file_only")
        .when(isnull("file_value"), "stored_only")
        .when(col("file_value") == col("stored_value"), "equal")
        .otherwise("different")
    )
    return unpivoted.withColumn("outcome", outcome).drop("_overflow")


def filter_discrepancies(comparison: DataFrame) -> DataFrame:
    """Return the rows from ``compare_metrics`` that failed to reconcile and need manual review."""
    return comparison.filter(col("outcome") != "equal")
