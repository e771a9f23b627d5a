WITH aimed AS (
    SELECT f.*, final_key, coalesce(final_key, f.project_key) AS target
    FROM current_facts f LEFT JOIN key_chains USING (project_key)
), settled AS (
    SELECT *, final_key IS NOT NULL AND (date_key IS NULL OR project_key = first(project_key) OVER (
        PARTITION BY target, date_key ORDER BY final_key IS NULL DESC, import_date DESC, surrogate_id DESC)) AS patched
    FROM aimed
)
SELECT surrogate_id AS source_id, file_name, s.sector, if(patched, final_key, s.project_key) AS project_key, s.date_key,
    coalesce(if(patched, p.project_city_name, NULL), s.project_city_name) AS project_city_name, patched
FROM settled s LEFT JOIN projects p ON p.project_key = final_key
QUALIFY bool_or(patched) OVER (PARTITION BY file_name)
