SELECT file_id, count(*) AS misses_before, count(*) - count(spelling) AS misses_after,
    if(misses_after = 0, 'accepted', 'misses') AS verdict, if(misses_after = 0, v.row_count, 0) AS rows_released
FROM main_verdicts v JOIN main_misses USING (file_id) LEFT JOIN main_suggestions USING (domain_name, missing_value)
WHERE v.verdict = 'misses' AND blocking
GROUP BY file_id, v.row_count
