"""Helpers for building synthetic CSV and XLSX test files."""

import csv
import io
import os
import zipfile
from collections.abc import Iterable
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.tables import SCHEMAS
from tests.builders import day, table


def make_workbook(
    sheets: dict[str, str], strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are stored and numbered in reverse order."""
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets, strict=True))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{number}"/>' for number, name in numbered_sheets
    )
    rels_xml = "".join(
        f'<Relationship Id="r{number}" Target="worksheets/sheet{number}.xml"/>'
        for number, _ in numbered_sheets
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        workbook_xml = f'<workbook xmlns="m" xmlns:r="r">{settings}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/styles.xml", f'<styleSheet xmlns="m">{styles}</styleSheet>'
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships>{rels_xml}<Relationship Id="s" Type="x/sharedStrings" Target="/xl/s.xml"/></Relationships>',
        )
        archive.writestr("xl/s.xml", f'<sst xmlns="m">{strings}</sst>')
        for number, name in reversed(numbered_sheets):
            worksheet_xml = f'<worksheet xmlns="m"><sheetData>{sheets[name]}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{number}.xml", worksheet_xml)
    return buffer.getvalue()


def make_text_rows_xml(*rows: list[str]) -> str:
    row_contents = (
        "".join(f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>' for cell in row)
        for row in rows
    )
    return "".join(f"<row>{content}</row>" for content in row_contents)


def to_csv(rows: list[list[str]], **dialect: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def make_sheet_rows(*rows: dict[str, str]) -> list[list[str]]:
    return [[*rows[0]], *([*row.values()] for row in rows)]


def save(path: Path, content: bytes, mtime: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))


def make_uploads_df(
    spark: SparkSession, files: Iterable[tuple[str, bytes]]
) -> DataFrame:
    """Build a file_uploads DataFrame from (name, content) pairs, with file IDs starting at 1."""
    rows = [
        (file_id, name, day(1), content)
        for file_id, (name, content) in enumerate(files, start=1)
    ]
    return table(spark, SCHEMAS["file_uploads"], rows)
