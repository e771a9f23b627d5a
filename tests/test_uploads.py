"""Tests for reading CSV and XLSX files. The corrupt files are synthetic."""

import os
from collections import Counter
from datetime import date
from random import Random

import pyarrow.parquet as pq

from lotledger.feeds.market import FOREIGN_INVESTMENT, MAIN_SECTOR
from lotledger.feeds.side import SCHOOLS
from lotledger.queries import files, loads
from tests.builders import values
from tests.expected import assert_same_rows, query_expected_rows


def test_upload_validation_matches_inbox_table_validation(spark, data_dir, tmp_path):
    cells_df = files.scan_csv(spark, data_dir).union(
        files.scan_workbooks(spark, data_dir)
    )
    pq.write_table(cells_df.toArrow(), tmp_path / "cells")
    # Define the inbox tables as views over the scanned cells so the source-file reference SQL validates the uploads.
    column_names = pq.read_schema(f"{data_dir}/survey_rows.parquet").names[2:]
    inbox_views_sql = f"""
        CREATE OR REPLACE VIEW survey_rows AS SELECT upload_id AS file_id, row_no,
            {", ".join(f"max(cell) FILTER (column_name = '{name}') AS {name}" for name in column_names)}
        FROM read_parquet('{tmp_path}/cells') GROUP BY ALL;
        CREATE OR REPLACE VIEW source_files AS SELECT upload_id AS file_id, '' AS folder, base_name,
            uploaded_at AS modified_at, 0 AS modified_by, list(DISTINCT column_name) AS header_cells
        FROM file_uploads LEFT JOIN read_parquet('{tmp_path}/cells') USING (upload_id) GROUP BY ALL;
    """
    outcomes_sql = f"""
        SELECT file_id, f.file_name,
            if(file_id IN (SELECT upload_id FROM read_parquet('{tmp_path}/cells') WHERE unreadable), 'unreadable',
                coalesce(replace(v.verdict, 'accepted', 'loaded'), 'empty')) AS outcome,
            count(row_no), coalesce(sum(stock), 0), coalesce(sum(taken), 0),
            f.file_rank IS NOT DISTINCT FROM max(max(a.file_rank)) OVER (PARTITION BY f.file_name)
        FROM listed_files f LEFT JOIN main_verdicts v USING (file_id) LEFT JOIN main_accepted a USING (file_id)
        WHERE is_main(f.feed) GROUP BY file_id, f.file_name, f.file_rank, v.verdict
    """
    ingested = loads.ingest_uploads(spark, data_dir).collect()
    assert_same_rows(
        ingested,
        (
            row.values()
            for row in query_expected_rows(data_dir, outcomes_sql, inbox_views_sql)
        ),
    )
    assert len(Counter(upload.verdict for upload in ingested)) > 2
