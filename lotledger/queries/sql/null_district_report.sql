SELECT file_id, row_no, file_name, as_label(coalesce(project_name, sub_project_name)) AS project_name
FROM main_typed
WHERE clean(project_district_name) IS NULL
