SELECT surrogate_id, file_name, sector, project_key, date_key, project_city_name, stock, taken, price
FROM current_facts f
WHERE EXISTS (FROM update_rows u WHERE u.sector = f.sector AND u.city = f.project_city_name)
    AND EXISTS (FROM update_rows u WHERE u.sector = f.sector AND u.row_date = f.date_key)
