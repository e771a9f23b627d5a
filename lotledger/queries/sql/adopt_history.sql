SELECT 'market_facts' AS stored_in, NULL::VARCHAR AS feed, file_name, NULL::BIGINT AS date_key, import_date,
    count(*) AS row_count
FROM current_facts GROUP BY file_name, import_date
UNION ALL
SELECT 'feed_facts', feed, file_name, series_date, import_date, count(*)
FROM (
    SELECT *, if(feed = 'FDI', date_key, NULL) AS series_date FROM feed_facts
    QUALIFY import_date = max(import_date) OVER (PARTITION BY feed, file_name, series_date)
)
GROUP BY feed, file_name, series_date, import_date
