WITH accepted AS (
    SELECT * FROM park_rows
    WHERE name_date IS NOT NULL AND file_id IN (
        SELECT file_id FROM park_rows GROUP BY file_id
        HAVING count(DISTINCT [c['sub_project_name']]) = count(*)
            AND count(city || district || status || project_sub_type) = count(*))
), minted AS (
    SELECT row_key,
        (SELECT max(project_key) FROM projects) + row_number() OVER (ORDER BY min([file_rank, row_no])) AS new_key
    FROM accepted WHERE known_key IS NULL GROUP BY row_key
)
SELECT file_id, row_no, name_date AS date_key, as_label(c['sub_project_name']) AS sub_project_name, city, district,
    as_label(c['developer_name']) AS developer, as_number(c['land_leaseable_land_area']) AS stock,
    as_number(c['land_leased_land_area']) AS taken, known_key, coalesce(known_key, new_key) AS project_key
FROM accepted LEFT JOIN minted USING (row_key)
