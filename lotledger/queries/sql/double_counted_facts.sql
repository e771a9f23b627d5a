SELECT project_key, date_key, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    max(surrogate_id) FILTER (place = 1) AS keep_id, coalesce(sum(stock) FILTER (place > 1), 0) AS excess_stock
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY project_key, date_key ORDER BY import_date DESC, surrogate_id DESC) AS place
    FROM current_facts WHERE project_key IS NOT NULL AND date_key IS NOT NULL)
GROUP BY project_key, date_key
HAVING count(*) > 1
