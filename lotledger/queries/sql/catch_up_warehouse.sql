WITH candidates AS (
    SELECT 'stored' AS origin, surrogate_id AS source_id, 0::BIGINT AS row_no, file_name, sector,
        project_key AS known_key, date_key, stock, taken, price, 0 AS turn
    FROM current_facts
    UNION ALL
    SELECT 'file', file_id, row_no, file_name, sector, known_key, row_date, stock, taken, price, file_rank
    FROM main_accepted
), dated AS (
    SELECT *, (SELECT min(turn) FROM candidates n WHERE n.file_name = c.file_name AND n.turn > c.turn) AS next_turn
    FROM candidates c
), aimed AS (
    SELECT u.*, origin, source_id, d.row_no AS fact_row
    FROM update_rows u
    LEFT JOIN dated d ON known_key = named_key AND d.date_key = row_date
        AND turn < file_rank AND file_rank < coalesce(next_turn, file_rank + 1)
    WHERE is_main(u.sector) AND file_id IN (SELECT file_id FROM update_verdicts WHERE verdict IN ('accepted', 'orphans'))
    QUALIFY bool_and(origin IS NOT NULL) OVER (PARTITION BY file_id)
), patches AS (
    SELECT origin, source_id, fact_row AS row_no, count(*) AS hits,
        arg_max(numeral(clean_keeping_zero(main_stock(a))), file_rank) AS new_stock,
        arg_max(numeral(clean_keeping_zero(main_taken(a))), file_rank) AS new_taken,
        arg_max(numeral(clean_keeping_zero(main_price(a))), file_rank) AS new_price
    FROM aimed a GROUP BY origin, source_id, fact_row
)
SELECT origin, source_id, row_no, file_name, sector, known_key, date_key, coalesce(new_stock, stock) AS stock,
    coalesce(new_taken, taken) AS taken, coalesce(new_price, price) AS price, coalesce(hits, 0) AS patch_hits
FROM dated LEFT JOIN patches USING (origin, source_id, row_no)
WHERE next_turn IS NULL
