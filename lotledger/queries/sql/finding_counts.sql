SELECT kind, sector, file_name, count(*) AS findings
FROM (
    SELECT 'duplicate' AS kind, sector, file_name FROM main_rows WHERE row_no < last_repeat
    UNION ALL SELECT 'miss', sector, file_name FROM main_misses WHERE blocking
    UNION ALL SELECT 'audit', sector, file_name FROM main_audit WHERE outcome <> 'equal'
    UNION ALL SELECT 'new_key', sector, file_name FROM main_accepted WHERE known_key IS NULL AND list_count(row_key) = 5)
GROUP BY ALL
