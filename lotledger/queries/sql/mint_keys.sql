SELECT file_id, row_no, new_key AS project_key, sector,
    as_label(coalesce(project_name, sub_project_name)) AS project_name, as_label(sub_project_name) AS sub_project_name,
    city, district, standard_grade AS grade, project_type, status AS current_status, standard_developer AS developer,
    (SELECT max(1) FROM main_accepted a WHERE a.row_key = n.row_key AND a.branded AND a.known_key IS NULL)
        AS branded_flag,
    as_number(latitude) AS latitude, as_number(longtitude) AS longtitude, row_date AS date_key
FROM main_new_projects n
