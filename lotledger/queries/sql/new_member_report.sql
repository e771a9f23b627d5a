SELECT file_id, row_no, sector,
    row_number() OVER (PARTITION BY sector ORDER BY city, launched NULLS FIRST, file_id, row_no) AS report_line,
    city, district, as_label(sub_project_name) AS sub_project_name, project_class, status,
    standard_developer AS developer, row_date AS date_key, launched AS launch_year
FROM (SELECT *, TRY_CAST(regexp_extract(clean(launch_year), '^[0-9]{4}$') AS INT) AS launched FROM main_accepted)
WHERE known_key IS NULL AND list_count(row_key) = 5
