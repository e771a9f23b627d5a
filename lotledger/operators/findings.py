"""Convert validation errors and warnings to a common schema so they can be stored and reported together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_json

from lotledger.columns import FILE_LOCATION
from lotledger.operators import gate, totals
from lotledger.operators.keys import PROJECT_DESCRIPTION_COLUMNS

_LOCATION_COLUMN_TYPES = {
    "file_source": "string",
    "file_id": "bigint",
    "row_no": "bigint",
}


def build_findings(
    df: DataFrame, kind: str, *detail_columns: str, blocking: Column | bool = False
) -> DataFrame:
    """Build one finding per row, with its location, whether it rejects the file, and ``detail_columns`` as JSON."""
    location_columns = [
        name if name in df.columns else lit(None).cast(dtype).alias(name)
        for name, dtype in _LOCATION_COLUMN_TYPES.items()
    ]
    return df.select(
        lit(kind).alias("kind"),
        "sector",
        "file_name",
        *location_columns,
        lit(blocking).alias("blocking"),
        to_json(struct(*detail_columns), {"ignoreNullFields": "false"}).alias("detail"),
    )


def duplicates(df: DataFrame) -> DataFrame:
    """Build a finding for each conformed row that has a later duplicate in the same file."""
    keyed_rows = df.dropna(subset="repeat_key").select(
        "sector", "file_name", *FILE_LOCATION, "row_no", "repeat_key"
    )
    return build_findings(
        gate.find_duplicate_rows(keyed_rows),
        "duplicate",
        "repeat_key",
        "last_row_no",
        blocking=True,
    )


def misses(df: DataFrame) -> DataFrame:
    """Build a finding for each value in a file that failed a dictionary lookup."""
    return missing_values(gate.missing_values(df))


def missing_values(miss_counts: DataFrame) -> DataFrame:
    """Build a finding for each row of ``gate.missing_values``."""
    return build_findings(
        miss_counts,
        "miss",
        "domain_name",
        "missing_value",
        "row_count",
        blocking=col("blocking"),
    )


def build_overflow_findings(control_totals: DataFrame) -> DataFrame:
    """Build a warning for each control total that overflowed because of a data entry error."""
    return build_findings(
        totals.find_overflows(control_totals), "overflow", "city", "date_key", "metric"
    )


def build_unusable_file_findings(files: DataFrame, reason: Column) -> DataFrame:
    """Build a finding for each listed file that was skipped, with the ``reason``."""
    return build_findings(
        files.withColumn("reason", reason), "unusable", "reason", blocking=True
    )


def build_date_mismatch_findings(df: DataFrame) -> DataFrame:
    """Build a warning for each file whose row dates do not match the date in its name."""
    mismatches = gate.find_date_mismatches(df.dropna(subset="name_date")).dropna(
        subset="warning"
    )
    return build_findings(mismatches, "date", "warning", "name_date", "rows_changed")


def build_new_project_findings(df: DataFrame) -> DataFrame:
    """Build a non-blocking finding for each project not yet in the dimension, at its first row in each file."""
    new_projects = df.filter(isnull("known_key")).groupBy(
        *FILE_LOCATION, "file_name", "sector", "natural_key"
    )
    first_rows = new_projects.agg(
        F.min(struct("row_no", *PROJECT_DESCRIPTION_COLUMNS)).alias("first")
    )
    return build_findings(
        first_rows.select("*", "first.*"), "new_key", *PROJECT_DESCRIPTION_COLUMNS
    )


def build_key_error_findings(df: DataFrame, *detail_columns: str) -> DataFrame:
    """Build a finding for each row that must reference exactly one existing project but does not."""
    invalid_rows = df.dropna(subset="key_fault")
    return build_findings(
        invalid_rows,
        "unknown_key",
        "key_fault",
        *detail_columns,
        *PROJECT_DESCRIPTION_COLUMNS,
        blocking=True,
    )
