WITH taken AS (
    SELECT file_id, file_name, feed, verdict, modified_by, modified_at, file_rank
    FROM listed_files
    JOIN (SELECT file_id, row_count, verdict FROM main_verdicts UNION ALL FROM sheet_verdicts) USING (file_id)
), rejected AS (
    SELECT f.*,
        min(o.file_rank) FILTER (o.verdict = 'accepted' AND o.file_rank > f.file_rank) AS mending_rank,
        CASE WHEN mending_rank IS NOT NULL THEN 'mended' WHEN max(o.file_rank) > f.file_rank THEN 'resent'
            WHEN bool_or(o.verdict = 'accepted') THEN 'stale' ELSE 'missing' END AS state
    FROM taken f JOIN taken o ON o.file_name = f.file_name
    WHERE f.verdict <> 'accepted'
    GROUP BY f.file_id, f.file_name, f.feed, f.verdict, f.modified_by, f.modified_at, f.file_rank
)
SELECT r.file_id, r.file_name, r.feed, r.verdict, r.modified_by AS editor, state,
    m.file_id AS mended_file_id, m.modified_by AS mended_by,
    (epoch_us(m.modified_at) - epoch_us(r.modified_at)) // 1000000 AS seconds_to_mend,
    if(state IN ('stale', 'missing'),
        row_number() OVER (PARTITION BY r.modified_by, state IN ('stale', 'missing') ORDER BY r.file_rank),
        NULL) AS queue_place
FROM rejected r LEFT JOIN taken m ON m.file_rank = r.mending_rank
