SELECT file_id, row_no, m.sector, verdict, date_key, project_name, sub_project_name, project_city_name,
    project_district_name, developer
FROM main_typed m JOIN main_verdicts USING (file_id)
WHERE verdict <> 'accepted'
