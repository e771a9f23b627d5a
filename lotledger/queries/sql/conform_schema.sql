WITH typed AS (
    SELECT file_id, row_no, row_date AS date_key, real_day(row_date) AS report_date,
        year(report_date)::INT AS report_year, quarter(report_date)::INT AS report_quarter,
        TRY_CAST(regexp_extract(replace(clean(m.launch_year), ',', ''), '^[+-]?[0-9]{1,9}$') AS INT) AS launch_year,
        as_number(m.latitude) AS latitude, as_number(m.longtitude) AS longtitude, stock, taken,
        [m.date_key, m.launch_year, m.latitude, m.longtitude, main_stock(m), main_taken(m)] AS raw_cells
    FROM main_typed m
)
SELECT * EXCLUDE (raw_cells),
    (list_count(list_transform(raw_cells, lambda cell: clean(cell)))
        - list_count([report_year, launch_year, latitude, longtitude, stock, taken]))::INT AS unreadable_cells
FROM typed
