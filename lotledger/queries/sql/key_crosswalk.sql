SELECT file_id, row_no, sector, project_key, new_project_key FROM key_pairs
