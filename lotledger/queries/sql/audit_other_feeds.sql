WITH newest AS (
    SELECT file_id, feed, file_name
    FROM sheet_verdicts JOIN listed_files USING (file_id)
    WHERE verdict = 'accepted' AND feed IN ('TENANT', 'PM', 'MACRO', 'FDI', 'INFRA')
    QUALIFY file_rank = max(file_rank) OVER (PARTITION BY file_name)
), stored AS (
    SELECT * FROM feed_facts
    QUALIFY import_date = max(import_date) OVER (PARTITION BY feed, file_name, if(feed = 'FDI', date_key, NULL))
), both_sides AS (
    SELECT feed, file_name, city, date_key, (clean(counted) IS NOT NULL)::INT AS in_file
    FROM sheet_evidence JOIN newest USING (file_id)
    UNION ALL BY NAME
    SELECT feed, file_name, if(feed = 'FDI', NULL, city) AS city, date_key, 1 AS in_store
    FROM stored JOIN newest USING (feed, file_name) JOIN calendar_days USING (date_key)
)
SELECT feed, file_name, city, date_key, sum(in_file)::BIGINT AS file_count, sum(in_store)::BIGINT AS stored_count,
    CASE WHEN stored_count IS NULL THEN 'file_only' WHEN file_count IS NULL THEN 'stored_only'
        WHEN file_count = stored_count THEN 'equal' ELSE 'different' END AS outcome
FROM both_sides
GROUP BY feed, file_name, city, date_key
