SELECT file_id, row_no, file_name, name_date AS date_key, as_label(c['infratructure_project']) AS work_name,
    city, district, as_label(c['region']) AS region_name, infrastructure_level_1, infrastructure_level_2,
    folded(clean(c['source_link'])) AS source_link
FROM work_rows
WHERE name_date IS NOT NULL
QUALIFY NOT bool_or(missed) OVER (PARTITION BY file_id)
