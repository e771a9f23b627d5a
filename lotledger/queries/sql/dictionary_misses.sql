SELECT file_id, domain_name, missing_value, blocking, row_count FROM main_misses
