SELECT domain_name, sector, missing_value AS raw_value, missing_value AS cleaned_value,
    DATE '2025-07-01' AS last_update, count(DISTINCT file_id) AS file_count, sum(row_count)::BIGINT AS row_count
FROM main_misses
WHERE blocking AND missing_value IS NOT NULL
GROUP BY domain_name, sector, missing_value
