SELECT file_id, file_name, sector, as_label(c['sub_project_name']) AS sub_project_name, city, district,
    grade AS project_class,
    if(sector = 'VLTH' AND EXISTS (FROM keyed_projects k WHERE k.member_key[:4] = row_key[:4]), 'ambiguous', 'unknown')
        AS key_fault,
    count(*) AS row_count
FROM product_rows
WHERE project_key IS NULL
GROUP BY ALL
