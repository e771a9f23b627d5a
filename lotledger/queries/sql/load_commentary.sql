SELECT file_id, row_no, file_name, modified_at AS file_date, name_date AS date_key, city,
    folded(clean(c['commentary_image'])) AS commentary_image
FROM commentary_rows
WHERE name_date IS NOT NULL
QUALIFY NOT bool_or(city IS NULL) OVER (PARTITION BY file_id)
