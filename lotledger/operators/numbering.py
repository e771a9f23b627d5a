"""Globally ordered, gapless row numbers and running totals without moving all rows to a single partition.

Rows are range-partitioned by the sort key. Each partition is numbered independently and offset by the total of the
preceding partitions. Inputs small enough to broadcast use a single partition, which saves several jobs.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import has_small_sources
from lotledger.sinks.scratch import Scratch


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    amounts: Mapping[str, Column],
    scratch: Scratch,
) -> DataFrame:
    """Add a cumulative sum column for each of ``amounts``, up to and including the current row.

    ``order`` must uniquely identify each row, and the amounts must be non-null integers.
    """
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if has_small_sources(rows):
        totals = {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        return (
            rows.repartition(1)
            .withColumn("_range", spark_partition_id())
            .withColumns(totals)
            .drop("_range")
        )
    # Range boundaries are sampled, so materialize the result to give both passes the same partitions.
    partitioned_df = scratch.keep(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = {
        name: expr(f"array({', '.join(map(str, offsets))})[_range]")
        + F.sum(amounts[name]).over(window)
        for name, offsets in _compute_partition_offsets(partitioned_df, amounts).items()
    }
    return partitioned_df.withColumns(totals).drop("_range")


def _compute_partition_offsets(
    partitioned_df: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Compute each partition's starting offsets. Collects at most one row per shuffle partition to the driver."""
    sums = partitioned_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    sums_by_partition = {row["_range"]: row for row in sums.collect()}
    preceding_sums = [
        sums_by_partition.get(partition_id)
        for partition_id in range(max(sums_by_partition, default=0))
    ]
    return {
        name: list(
            accumulate((row[name] if row else 0 for row in preceding_sums), initial=0)
        )
        for name in amounts
    }


def number_rows(
    rows: DataFrame,
    output_col: str,
    order: Sequence[str],
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number as ``output_col``, sorted by ``order`` and restarting per ``within`` group."""
    numbered_df = running_totals(rows, [*within, *order], {output_col: lit(1)}, scratch)
    if not within:
        return numbered_df
    offsets = scratch.keep(
        numbered_df.groupBy(*within).agg((F.min(output_col) - 1).alias("_before"))
    )
    return (
        join_null_safe(numbered_df, offsets, within)
        .withColumn(output_col, col(output_col) - col("_before"))
        .drop("_before")
    )
