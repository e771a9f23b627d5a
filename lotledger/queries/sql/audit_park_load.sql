WITH newest AS (
    SELECT *
    FROM (SELECT * FROM park_rows QUALIFY NOT bool_or(repeated OR missed) OVER (PARTITION BY file_id))
    QUALIFY file_rank = max(file_rank) OVER (PARTITION BY file_name)
), counted AS (
    SELECT file_name, city, date_key, (clean(c['sub_project_name']) IS NOT NULL)::INT AS in_file FROM newest
    UNION ALL BY NAME
    SELECT file_name, project_city_name AS city, date_key, 1 AS in_store
    FROM current_facts JOIN calendar_days USING (date_key)
    WHERE file_name IN (SELECT file_name FROM newest)
)
SELECT file_name, city, date_key, sum(in_file)::BIGINT AS file_count, sum(in_store)::BIGINT AS stored_count,
    CASE WHEN stored_count IS NULL THEN 'file_only' WHEN file_count IS NULL THEN 'stored_only'
        WHEN file_count = stored_count THEN 'equal' ELSE 'different' END AS outcome
FROM counted
GROUP BY file_name, city, date_key
