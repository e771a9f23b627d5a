WITH accepted AS (
    SELECT * FROM main_rows
    WHERE name_date IS NOT NULL AND file_id IN (
        SELECT file_id FROM main_rows GROUP BY file_id
        HAVING count(DISTINCT [sub_project_name]) = count(*) AND count(city || district || status) = count(*))
), minted AS (
    SELECT row_key,
        (SELECT max(project_key) FROM projects) + row_number() OVER (ORDER BY min([file_rank, row_no])) AS new_key
    FROM accepted WHERE known_key IS NULL GROUP BY row_key
)
SELECT file_id, row_no, sector, name_date AS date_key, as_label(sub_project_name) AS sub_project_name, city, district,
    stock, taken, known_key, coalesce(known_key, new_key) AS project_key
FROM accepted LEFT JOIN minted USING (row_key)
