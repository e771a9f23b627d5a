SELECT file_id, file_name, sector, row_count, duplicate_rows, miss_rows, verdict FROM main_verdicts
