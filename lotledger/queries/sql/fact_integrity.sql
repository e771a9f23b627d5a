SELECT surrogate_id, fault, file_name, project_key, date_key
FROM (
    SELECT surrogate_id, file_name, f.project_key, f.date_key,
        f.project_key IS NULL AS no_project,
        f.project_key IS NOT NULL AND p.project_key IS NULL AS unknown_project,
        f.date_key IS NULL AS no_date,
        f.date_key NOT IN (SELECT date_key FROM calendar_days) AS unknown_date,
        p.project_key IS NOT NULL AND match_form(f.project_city_name) IS DISTINCT FROM match_form(p.project_city_name)
            AS other_city
    FROM current_facts f LEFT JOIN projects p ON p.project_key = f.project_key
) UNPIVOT (applies FOR fault IN (no_project, unknown_project, no_date, unknown_date, other_city))
WHERE applies
