"""Repair status of rejected files: which were fixed, by whom and how quickly, and which are still open."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    struct,
    timestamp_diff,
    to_date,
    when,
)

from lotledger.columns import FILE_ORDER
from lotledger.operators import gate
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.operators.numbering import number_rows
from lotledger.sinks.scratch import Scratch


def repair_states(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per rejected file in the validated ``files``, which must have ``verdict`` and ``editor`` columns.

    ``state`` depends on the other files with the same file name stem, in file order. It is ``mended`` if a later file
    was accepted, and ``resent`` if later files exist but none was accepted. Otherwise the file is open: ``stale`` if
    the warehouse can fall back on an earlier file, else ``missing``. The next accepted file supplies
    ``mended_file_id``, ``mended_by`` and ``seconds_to_mend``. ``queue_place`` ranks each editor's open files, oldest
    first; files with an unknown editor share one queue.
    """
    state = (
        when(isnotnull("mending"), "mended")
        .when(struct(*FILE_ORDER) < col("last_file"), "resent")
        .when(col("has_accepted"), "stale")
        .otherwise("missing")
    )
    states_df = gate.rejected_files(_with_stem_history(files)).select(
        *files.columns,
        state.alias("state"),
        col("mending.file_id").alias("mended_file_id"),
        col("mending.editor").alias("mended_by"),
        timestamp_diff("SECOND", "file_date", "mending.file_date").alias(
            "seconds_to_mend"
        ),
    )
    states_df = scratch.keep(states_df)
    is_open = col("state").isin("stale", "missing")
    queued_df = number_rows(
        states_df.filter(is_open), "queue_place", FILE_ORDER, scratch, within=["editor"]
    )
    return union_all([queued_df, states_df.filter(~is_open)])


def _with_stem_history(files: DataFrame) -> DataFrame:
    """Add ``last_file``, ``has_accepted`` and ``mending`` (the next accepted file), computed per file name stem.

    Windows run within each day and then across daily aggregates, so no single task gets all files of a skewed stem.
    """
    accepted_file = when(col("verdict") == gate.ACCEPTED, struct(*FILE_ORDER, "editor"))
    with_day_df = files.withColumns(
        {"day": to_date("file_date"), "accepted": accepted_file}
    )
    daily_df = with_day_df.groupBy("file_name", "day").agg(
        F.min("accepted").alias("accepted"),
        F.max(struct(*FILE_ORDER)).alias("last_file"),
    )
    stem_window = Window.partitionBy("file_name")
    later_days_window = stem_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    history_df = daily_df.select(
        *("file_name", "day"),
        F.min("accepted").over(later_days_window).alias("accepted_later"),
        F.max("last_file").over(stem_window).alias("last_file"),
        (count("accepted").over(stem_window) > 0).alias("has_accepted"),
    )
    rest_of_day_window = Window.partitionBy("file_name", "day").orderBy(
        *map(desc, FILE_ORDER)
    )
    next_accepted_file = coalesce(
        F.min("accepted").over(rest_of_day_window), "accepted_later"
    )
    return join_null_safe(with_day_df, history_df, ["file_name", "day"]).withColumn(
        "mending", next_accepted_file
    )
