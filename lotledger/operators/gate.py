"""File-level validation of conformed rows. Each file is accepted or rejected as a whole, independently of the others.

These functions aggregate before shuffling, so large files and heavily duplicated rows do not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    when,
)

from lotledger.columns import FILE_COLUMNS, FILE_LOCATION, FILE_ORDER
from lotledger.operators.joins import join_null_safe, join_files_salted, last_per_group

ACCEPTED = "accepted"


def has_blocking_miss() -> Column:
    """Return whether a conformed row has a failed lookup that rejects its file."""
    return array_contains("misses.blocking", True).eqNullSafe(True)


def validate_files(
    df: DataFrame, file_columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Return one row per file with its ``file_columns``, error counts and the first applicable ``verdict``.

    In order: ``duplicates``, ``misses``, ``unknown_key`` (for rows with a ``key_fault``), ``accepted``.
    """
    key_error = col("key_fault") if "key_fault" in df.columns else lit(None)
    per_key = df.groupBy(*file_columns, "repeat_key").agg(
        count("*").alias("row_count"),
        count_if(has_blocking_miss()).alias("miss_rows"),
        count(key_error).alias("unknown_rows"),
        F.max("row_no").alias("last_row_no"),
    )
    duplicate_count = when(
        col("repeat_key").isNotNull(), col("row_count") - 1
    ).otherwise(0)
    per_file = per_key.groupBy(*file_columns).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(duplicate_count).alias("duplicate_rows"),
        F.sum("miss_rows").alias("miss_rows"),
        F.sum("unknown_rows").alias("unknown_rows"),
        F.max("last_row_no").alias("last_row_no"),
    )
    verdict = (
        when(col("duplicate_rows") > 0, "duplicates")
        .when(col("miss_rows") > 0, "misses")
        .when(col("unknown_rows") > 0, "unknown_key")
        .otherwise(ACCEPTED)
    )
    return per_file.withColumn("verdict", verdict)


def get_accepted_files(validation_results: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return validation_results.filter(col("verdict") == ACCEPTED)


def rejected_files(validation_results: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return validation_results.filter(col("verdict") != ACCEPTED)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the last file per stem in file order, which a load would make the current version."""
    return last_per_group(
        files.select("file_name", *FILE_ORDER), ["file_name"], FILE_ORDER
    )


def filter_by_file_id(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the data rows or control totals whose ``file_id`` is in ``files``."""
    file_ids = files.select("file_id")
    if "row_no" in df.columns:
        return join_files_salted(df, file_ids, "left_semi")
    return join_null_safe(df, file_ids, "file_id", "left_semi")


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the conformed rows of the files that pass validation."""
    return filter_by_file_id(df, get_accepted_files(validate_files(df, ["file_id"])))


def find_duplicate_rows(
    df: DataFrame, key_columns: Sequence[str] = ("repeat_key",)
) -> DataFrame:
    """Return rows whose key (null-safe) is duplicated later in their file. ``last_row_no`` is the last occurrence."""
    per_key = df.groupBy("file_id", *key_columns).agg(
        F.max("row_no").alias("last_row_no"), count("*").alias("_size")
    )
    duplicates = join_null_safe(
        df,
        per_key.filter(col("_size") > 1).drop("_size"),
        ["file_id", *key_columns],
        "inner",
    )
    return duplicates.filter(~equal_null("row_no", "last_row_no"))


def missing_values(df: DataFrame) -> DataFrame:
    """Count the rows with a failed dictionary lookup per file, domain and spelling."""
    misses = df.select(*FILE_LOCATION, "file_name", "sector", inline("misses"))
    return misses.groupBy(*misses.columns).agg(count("*").alias("row_count"))


def find_date_mismatches(df: DataFrame) -> DataFrame:
    """Compare each row's ``row_date_key`` with the date in its file name. Every file name must contain a date.

    ``warning`` is ``several`` if a file has multiple distinct row dates (an unparseable date counts as one),
    ``different`` if its only row date differs from the file name's, and null otherwise.
    """
    date_counts = df.groupBy(*FILE_COLUMNS, "row_date_key").count()
    mismatch_count = when(equal_null("row_date_key", "name_date"), 0).otherwise(
        col("count")
    )
    per_file = date_counts.groupBy(*FILE_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_dates"),
        F.sum(mismatch_count).alias("rows_changed"),
    )
    warning = when(col("distinct_dates") > 1, "several").when(
        col("rows_changed") > 0, "different"
    )
    return per_file.withColumn("warning", warning)
