WITH checked AS (
    SELECT file_id, feed, row_no < last_repeat AS repeated, row_key, known_key FROM main_rows
    UNION ALL
    SELECT file_id, feed, repeated, row_key, known_key FROM park_rows
), failed AS (
    SELECT file_id, domain_name, missing_value FROM main_misses WHERE blocking
    UNION SELECT file_id, 'City', match_form(clean(c['city'])) FROM park_rows WHERE city IS NULL
    UNION SELECT file_id, 'District', match_form(clean(c['district'])) FROM park_rows WHERE district IS NULL
    UNION SELECT file_id, 'Status', match_form(clean(c['status'])) FROM park_rows WHERE status IS NULL
    UNION SELECT file_id, 'Sub_Type', match_form(clean(coalesce(c['project_sub_type'], c['project_type'])))
    FROM park_rows WHERE project_sub_type IS NULL
    UNION SELECT file_id, 'Developer', match_form(coalesce(clean(c['developer_name']), 'No Information'))
    FROM park_rows WHERE developer IS NULL
)
SELECT *, duplicate_rows + misses = 0 AS ready
FROM (
    SELECT file_id, feed, count(*) AS row_count,
        (SELECT count(*) FROM header_differences h WHERE h.file_id = checked.file_id) AS header_faults,
        (SELECT count(*) FROM overlong_columns o WHERE o.file_id = checked.file_id) AS long_columns,
        count(*) FILTER (repeated) AS duplicate_rows,
        (SELECT count(*) FROM failed WHERE failed.file_id = checked.file_id) AS misses,
        count(DISTINCT row_key) FILTER (known_key IS NULL) AS new_members
    FROM checked
    GROUP BY file_id, feed)
