SELECT a.file_id, a.row_no, a.file_name, a.sector, a.row_date AS date_key,
    as_label(coalesce(a.project_name, a.sub_project_name)) AS project_name,
    as_label(a.sub_project_name) AS sub_project_name,
    a.city, a.district, a.status, a.standard_developer AS developer, a.standard_grade AS grade, a.project_type,
    a.stock, a.taken, a.price, a.known_key, coalesce(a.known_key, n.new_key) AS project_key
FROM main_accepted a LEFT JOIN main_new_projects n USING (row_key)
