WITH accepted AS (
    SELECT * FROM park_rows QUALIFY NOT bool_or(repeated OR missed) OVER (PARTITION BY file_id)
), minted AS (
    SELECT row_key,
        (SELECT max(project_key) FROM projects) + row_number() OVER (ORDER BY min([file_rank, row_no])) AS new_key
    FROM accepted WHERE known_key IS NULL GROUP BY row_key
)
SELECT file_id, row_no, file_name, date_key,
    as_label(coalesce(c['project_name'], c['sub_project_name'])) AS project_name,
    as_label(c['sub_project_name']) AS sub_project_name,
    city, district, status, project_sub_type, developer,
    looked_up('Type', 'IP', clean(c['project_type'])) AS project_type,
    as_number(c['land_leaseable_land_area']) AS stock,
    as_number(c['land_leased_land_area']) AS taken,
    as_number(c['land_avg_rent_actual']) AS price,
    known_key, coalesce(known_key, new_key) AS project_key
FROM accepted LEFT JOIN minted USING (row_key)
