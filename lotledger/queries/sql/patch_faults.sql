SELECT file_id, row_no, file_name, sector, named_key AS project_key, row_date AS date_key,
    if(orphan, 'orphan', 'unknown') AS key_fault
FROM update_rows
WHERE orphan OR named_key IS NULL
