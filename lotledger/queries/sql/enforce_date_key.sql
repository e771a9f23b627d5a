SELECT file_id, name_date, count(*) AS row_count, count(DISTINCT [row_date]) AS distinct_dates,
    count(*) FILTER (row_date IS DISTINCT FROM name_date) AS rows_changed,
    CASE WHEN distinct_dates > 1 THEN 'several' WHEN rows_changed > 0 THEN 'different' END AS warning
FROM (
    SELECT file_id, name_date, as_date_key(date_key) AS row_date FROM survey_data
    UNION ALL
    SELECT file_id, name_date, as_date_key(c['date_key']) FROM sheet_maps)
WHERE name_date IS NOT NULL
GROUP BY file_id, name_date
