WITH standing AS (
    SELECT * EXCLUDE (stock, taken, price, import_date, file_date, sector) FROM all_facts
    WHERE version_age <= 2 AND file_name IN (SELECT file_name FROM all_facts WHERE version_age = 2)
    QUALIFY surrogate_id = max(surrogate_id) OVER (PARTITION BY file_name, version_age, project_key, date_key)
), per_column AS (
    SELECT file_name, project_key, date_key, column_name,
        max(surrogate_id) FILTER (version_age = 2) AS old_id,
        max(surrogate_id) FILTER (version_age = 1) AS new_id,
        count(DISTINCT cell) > 1 AS differs
    FROM (
        UNPIVOT (
            SELECT file_name, project_key, date_key, version_age, surrogate_id,
                [COLUMNS(* EXCLUDE (file_name, project_key, date_key, version_age, surrogate_id))::VARCHAR]
            FROM standing)
        ON COLUMNS(* EXCLUDE (file_name, project_key, date_key, version_age, surrogate_id))
        INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT file_name, project_key, date_key,
    CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_id, new_id, string_agg(column_name, ',' ORDER BY column_name) FILTER (differs) AS changed_columns
FROM per_column
GROUP BY file_name, project_key, date_key, old_id, new_id
HAVING change_kind <> 'changed' OR bool_or(differs)
