WITH stored (source, row_id, file_name, import_date, date_key, feed) AS (
    SELECT 'market_facts', surrogate_id, file_name, import_date, date_key, NULL FROM market_facts
    UNION ALL SELECT 'feed_facts', record_id, file_name, import_date, date_key, feed FROM feed_facts
), marked AS (
    SELECT *, import_date >= TIMESTAMP '2024-05-01' AND import_date < TIMESTAMP '2024-12-01' AS faulty FROM stored
)
SELECT source, row_id, file_name, import_date, date_key,
    CASE WHEN import_date = max(import_date) OVER series THEN if(faulty, 'withdrawn_current', NULL)
        WHEN faulty THEN 'withdrawn_superseded'
        WHEN import_date = max(if(faulty, NULL, import_date)) OVER series THEN 'restored' END AS outcome,
    bool_and(faulty) OVER (PARTITION BY source, file_name) AS needs_reload
FROM marked
WINDOW series AS (PARTITION BY source, feed, file_name, if(feed = 'FDI', date_key, NULL))
QUALIFY outcome IS NOT NULL
