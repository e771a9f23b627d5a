"""Builders for small test inboxes and warehouses. All places, projects and companies are fictional."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.feeds.sectors import MEASURES
from lotledger.operators.calendar import build_calendar
from lotledger.operators.keys import PROJECTS_SCHEMA
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import ROW_TABLES, Inbox
from lotledger.sources.tables import SCHEMAS

PROJECTS = PROJECTS_SCHEMA
FACTS = (
    "surrogate_id bigint, file_name string, import_date timestamp_ntz, file_date timestamp_ntz, sector string, "
    "project_key bigint, date_key bigint, project_city_name string, project_status string, form string, "
    + ", ".join(f"{measure} double" for measure in MEASURES)
)
# Domain, sector, raw value and cleaned value.
DICTIONARY_ENTRIES = (
    ("City", None, "Lam Khuê", "Lam Khue"),
    ("City", None, "TP. Lam Khue", "Lam Khue"),
    ("City", None, "Da Moc", "Da Moc"),
    ("District", None, "Quận 1", "District 1"),
    ("District", None, "Quan 2", "District 2"),
    ("Status", None, "Operating", "Operating"),
    ("Grade", None, "A", "A"),
    ("Grade", None, "B", "B"),
    ("Type", "VLTH", "Villa", "Villa"),
    ("Sub_Type", "IP", "Land", "Land"),
    ("Developer", "Main Sector", "No Information", "No Information"),
    ("Developer", "Ip", "No Information", "No Information"),
    ("Indicator", None, "CPI", "Consumer Prices"),
)
RUN = Run("first", datetime(2025, 7, 1))
LATER_RUN = Run("second", datetime(2025, 8, 1))


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=False))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = df.select(*columns).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


@dataclass
class Sheet:
    """A source file whose rows are dicts of header name to cell value."""

    name: str
    rows: Sequence[Mapping[str, str | None]]
    modified_at: datetime = day(1)

    @property
    def header(self) -> list[str]:
        return list(dict.fromkeys(name for row in self.rows for name in row))


def make_inbox_tables(spark: SparkSession, *sheets: Sheet) -> dict[str, DataFrame]:
    """Build the file listing and row tables for the sheets, with file IDs starting at 1."""
    numbered = list(enumerate(sheets, start=1))
    listing = [
        (file_id, "inbox", sheet.name, sheet.modified_at, None, sheet.header)
        for file_id, sheet in numbered
    ]
    records = [
        (file_id, row_no, [row.get(name) for name in sheet.header])
        for file_id, sheet in numbered
        for row_no, row in enumerate(sheet.rows, start=1)
    ]
    rows = table(spark, SCHEMAS["sheet_rows"], records)
    return {
        "source_files": table(spark, SCHEMAS["source_files"], listing),
        **dict.fromkeys(ROW_TABLES, rows),
    }


def make_inbox(spark: SparkSession, *sheets: Sheet) -> Inbox:
    return Inbox(make_inbox_tables(spark, *sheets))


def make_row(name: str | None, **cells: str | None) -> dict[str, str | None]:
    """Build a valid main-sector row for a grade A project in District 1 of Lam Khue."""
    return {
        "Date_Key": "20240331",
        "Sub_Project_Name": name,
        "Project_City_Name": "Lam Khue",
        "Project_District_Name": "Quan 1",
        "Grade": "A",
        "Project_Status": "Operating",
    } | cells


def make_project(key: int, name: str | None, **overrides: object) -> dict:
    """Build the office project record that matches ``make_row(name)``."""
    return {
        "project_key": key,
        "sector": "OFFICE",
        "sub_project_name": name,
        "project_city_name": "Lam Khue",
        "project_district_name": "District 1",
        "project_grade": "A",
        "date_key": 20200331,
    } | overrides


def make_fact(surrogate_id: int, project_key: int | None, **overrides: object) -> dict:
    return {
        "surrogate_id": surrogate_id,
        "file_name": "Office_North_20240331",
        "import_date": day(1),
        "file_date": day(1),
        "sector": "OFFICE",
        "project_key": project_key,
        "date_key": 20240331,
        "project_city_name": "Lam Khue",
    } | overrides


def dictionary(
    spark: SparkSession, entries: Sequence[tuple] = DICTIONARY_ENTRIES
) -> DataFrame:
    return table(
        spark,
        SCHEMAS["dictionary_entries"],
        [(entry_id, *entry) for entry_id, entry in enumerate(entries, 1)],
    )


def calendar(spark: SparkSession) -> DataFrame:
    return build_calendar(
        spark, datetime(2022, 1, 1).date(), datetime(2025, 12, 31).date()
    )


def make_base_tables(
    spark: SparkSession,
    projects: Sequence[dict] = (),
    facts: Sequence[dict] = (),
    entries: Sequence[tuple] = DICTIONARY_ENTRIES,
) -> dict[str, DataFrame]:
    return {
        "dictionary_entries": dictionary(spark, entries),
        "projects": table(spark, PROJECTS, projects),
        "market_facts": table(spark, FACTS, facts),
        "calendar_days": calendar(spark),
    }


def make_warehouse(
    spark: SparkSession, base_dir: Path, **seed_data: Sequence
) -> Warehouse:
    return Warehouse(
        spark, str(base_dir / "warehouse"), make_base_tables(spark, **seed_data)
    )
