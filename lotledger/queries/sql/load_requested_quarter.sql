WITH outcomes AS (
    SELECT file_id, folder, file_name, feed,
        coalesce(replace(v.verdict, 'accepted', 'loaded'), 'empty') AS verdict,
        if(v.verdict = 'accepted', row_count, 0) AS rows_loaded
    FROM listed_files
    LEFT JOIN (SELECT file_id, row_count, verdict FROM main_verdicts UNION ALL FROM sheet_verdicts) v USING (file_id)
    WHERE is_main(feed) OR feed IN ('IP', 'TENANT', 'PM', 'MACRO', 'COMMENTARY', 'FDI', 'INFRA')
)
SELECT family, outcomes.*
FROM (SELECT unnest(['FDI', 'Commentary', 'Infra', 'Macro economic', 'IP', 'Product mix', 'Main sector']) AS family)
LEFT JOIN outcomes
    ON regexp_full_match(folder, 'inbox/' || family || '/(2024/Q1|[^/]*(?i:lam|dien|an|zzz)[^/]*(/2024/Q1)?)')
