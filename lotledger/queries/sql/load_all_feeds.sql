SELECT file_id, file_name, feed,
    coalesce(replace(v.verdict, 'accepted', 'loaded'), 'empty') AS verdict,
    coalesce(row_count, 0) AS rows_read,
    if(v.verdict = 'accepted', row_count, 0) AS rows_loaded
FROM listed_files
LEFT JOIN (SELECT file_id, row_count, verdict FROM main_verdicts UNION ALL FROM sheet_verdicts) v USING (file_id)
WHERE is_main(feed) OR feed IN ('IP', 'TENANT', 'PM', 'MACRO', 'COMMENTARY', 'FDI', 'INFRA')
