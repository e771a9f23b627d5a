"""Measures standardized across sectors, and deterministic sums that do not depend on row order."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_sum, when

from lotledger.feeds.sectors import SECTORS

SHARED_MEASURES = ("stock", "taken", "price")


def shared_measures(columns: Collection[str]) -> dict[str, Column]:
    """Build ``withColumns`` expressions for stock, taken and price from ``sector`` and the given measure columns.

    For example, stock is lettable area for offices and room count for hotels. All three are null for unknown sectors.
    """
    return {
        measure: _select_measure_by_sector(measure, columns)
        for measure in SHARED_MEASURES
    }


def _select_measure_by_sector(measure: str, columns: Collection[str]) -> Column:
    sources = {sector.name: getattr(sector, measure) for sector in SECTORS}
    branches = " ".join(
        f"WHEN '{sector}' THEN {source}"
        for sector, source in sources.items()
        if source in columns
    )
    return expr(f"CASE sector {branches} END" if branches else "double(NULL)")


def exact(value: Column, scale: int = 10) -> Column:
    """Cast to decimal so that sums are order-independent. Values that need more than 38 digits become null."""
    return value.try_cast(f"decimal(38,{scale})")


def strict_sum(value: Column) -> Column:
    """Sum the values, returning null if any value is null or the sum overflows."""
    return when(count(value) == count("*"), try_sum(value))


def exact_sum(value: Column, scale: int = 10) -> Column:
    """Sum as decimals, treating nulls as 0. Return null only if a mistyped value or the sum overflows a decimal."""
    max_abs = F.max(F.abs(value))
    return when(max_abs.isNull(), 0).when(
        max_abs < 10.0 ** (38 - scale), try_sum(exact(value, scale))
    )


def control_total(value: Column) -> Column:
    """Sum exactly at six decimal places, treating nulls as 0, and truncate toward zero: 1.6, 1.3 and null give 2.

    An overflow returns null instead of failing the job; ``totals.find_overflows`` reports it.
    """
    return exact_sum(value, scale=6).try_cast("bigint")
