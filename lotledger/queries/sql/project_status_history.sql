WITH reports AS (
    SELECT project_key, f.date_key, project_status, match_form(project_status) AS state, current_status
    FROM current_facts f JOIN calendar_days USING (date_key) JOIN projects USING (project_key)
    WHERE state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_key, f.date_key ORDER BY f.import_date DESC, surrogate_id DESC) = 1
), ended AS (
    SELECT *, (
        SELECT min(n.date_key) FROM reports n
        WHERE n.project_key = r.project_key AND n.date_key > r.date_key AND n.state <> r.state) AS valid_to
    FROM reports r
)
SELECT project_key, min(date_key) AS valid_from, valid_to, max(date_key) AS last_seen,
    arg_min(project_status, date_key) AS status, count(*) AS reports,
    if(valid_to IS NULL, bool_or(match_form(current_status) IS DISTINCT FROM state), NULL) AS outdated
FROM ended
GROUP BY project_key, valid_to
