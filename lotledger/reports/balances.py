"""Reconciliation checks on stored measures, within a row and against the previous quarter."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct

from lotledger.columns import FACT_PRECEDENCE
from lotledger.feeds.sectors import SECTORS
from lotledger.operators.calendar import join_calendar, quarter_number
from lotledger.operators.joins import last_per_group
from lotledger.reports.market import current_facts


@dataclass(frozen=True)
class BalanceRule:
    """A reconciliation rule for a derived measure, applied to the sectors that report it.

    Attributes:
        expected: SQL expression over ``stock``, ``taken`` and their prior-quarter values in the ``previous`` struct.
    """

    rule_name: str
    measure: str
    expected: str


BALANCE_RULES = (
    BalanceRule("remainder", "vacant_area", "stock - taken"),
    BalanceRule("remainder", "available_units", "stock - taken"),
    BalanceRule("supply", "new_supply", "stock - previous.stock"),
    BalanceRule("sales", "quarterly_sales", "taken - previous.taken"),
)


def imbalances(
    facts: DataFrame, calendar: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return one row for each rule in ``BALANCE_RULES`` that a current fact violates by more than ``tolerance``.

    Only the latest fact per project and quarter is checked, so each window partition has one row per quarter. A null
    measure is ``reported`` as 0, since loads store zero as null. A rule is skipped if its ``expected`` value cannot be
    computed. ``previous_id`` identifies the previous quarter's fact for rules that use it.
    """
    precedence = ("date_key", *FACT_PRECEDENCE)
    measures = [rule.measure for rule in BALANCE_RULES]
    dated_df = join_calendar(
        current_facts(facts).dropna(subset="project_key"), calendar
    ).select(
        *(
            "sector",
            "project_key",
            "file_name",
            "stock",
            "taken",
            *precedence,
            *measures,
        ),
        quarter_number().alias("quarter"),
    )
    previous_quarter_window = (
        Window.partitionBy("sector", "project_key")
        .orderBy("quarter")
        .rangeBetween(-1, -1)
    )
    latest_df = last_per_group(
        dated_df, ["sector", "project_key", "quarter"], precedence
    )
    with_previous_df = latest_df.withColumn(
        "previous",
        first(struct("surrogate_id", "stock", "taken")).over(previous_quarter_window),
    )
    checks_df = with_previous_df.selectExpr(
        "*", f"inline(array({', '.join(map(_build_check_sql, BALANCE_RULES))}))"
    )
    return checks_df.filter(
        F.abs(col("reported") - col("expected")) > tolerance
    ).select(
        *(
            "surrogate_id",
            "rule_name",
            "file_name",
            "sector",
            "project_key",
            "date_key",
        ),
        *("previous_id", "reported", "expected"),
    )


def _build_check_sql(balance: BalanceRule) -> str:
    sectors = ", ".join(
        repr(sector.name) for sector in SECTORS if balance.measure in sector.measures
    )
    previous_id = (
        "previous.surrogate_id" if "previous." in balance.expected else "bigint(NULL)"
    )
    return f"""struct(
        '{balance.rule_name}' AS rule_name, {previous_id} AS previous_id, coalesce({balance.measure}, 0) AS reported,
        if(sector IN ({sectors}), {balance.expected}, NULL) AS expected)"""
