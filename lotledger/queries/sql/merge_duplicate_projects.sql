SELECT *, (SELECT count(*) FROM market_facts f WHERE f.project_key = going.project_key) AS fact_rows
FROM (
    SELECT project_key, 'duplicate' AS reason, max(project_key) OVER (PARTITION BY member_key) AS survivor_key
    FROM keyed_projects WHERE date_key IS NOT NULL QUALIFY project_key < survivor_key
    UNION ALL
    SELECT project_key, 'empty', NULL FROM projects WHERE date_key IS NULL
) going
