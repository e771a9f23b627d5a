SELECT file_name, import_date, (row_number() OVER history)::INT AS version_no,
    lead(import_date) OVER history AS superseded_at, count(*) AS row_count,
    count(*) - lag(count(*)) OVER history AS row_change
FROM market_facts
GROUP BY file_name, import_date
WINDOW history AS (PARTITION BY file_name ORDER BY import_date)
