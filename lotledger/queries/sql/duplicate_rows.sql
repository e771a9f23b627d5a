SELECT rule_name, file_id, row_no, last_row_no, sub_project_name
FROM (
    SELECT file_id, row_no, sub_project_name,
        max(row_no) OVER (PARTITION BY file_id, sub_project_name) AS "name",
        last_repeat AS scoped,
        max(row_no) OVER (PARTITION BY file_id, row_date, row_key) AS "normalized"
    FROM main_rows
) UNPIVOT (last_row_no FOR rule_name IN ("name", scoped, "normalized"))
WHERE row_no < last_row_no
