"""Build one time series per location and economic indicator from overlapping and revised source files."""

from pyspark.sql import DataFrame

from lotledger.columns import FILE_COLUMNS
from lotledger.feeds.market import MACRO
from lotledger.operators import gate, merging
from lotledger.plans.judge import conform_feed, read_dictionary
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.summaries import SummaryTable
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import Inbox

SERIES = SummaryTable("indicator_series", merging.combine_series_points)
MERGED_FILES = "indicator_series_files"


def merge_indicator_files(inbox: Inbox, warehouse: Warehouse, run: Run) -> None:
    """Upsert values from indicator files that pass validation into the stored series.

    Files may arrive in any order and across any number of runs. Previously merged files are skipped.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.change(
        "merge indicators", run
    ) as change:
        pending = (
            inbox.without(warehouse.read(MERGED_FILES))
            if MERGED_FILES in warehouse
            else inbox
        )
        df = scratch.keep(conform_feed(MACRO, pending, read_dictionary(warehouse)))
        files = gate.get_accepted_files(gate.validate_files(df)).select(*FILE_COLUMNS)
        points = merging.to_series_points(
            gate.filter_by_file_id(df, change.append(MERGED_FILES, run.stamp(files)))
        )
        SERIES.upsert(points, warehouse, change)


def read_current_series(warehouse: Warehouse) -> DataFrame:
    """Return each data point's latest value, unit and source file, plus its first value and a revision flag."""
    return SERIES.read(warehouse).selectExpr(
        *merging.SERIES_POINT_KEY,
        "latest.indicator_value AS latest_figure",
        "first.indicator_value AS first_figure",
        "latest.indicator_unit",
        "latest.file_id",
        "reports",
        "latest.indicator_value <> first.indicator_value AS revised",
    )
