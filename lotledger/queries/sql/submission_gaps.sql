WITH covered AS (
    SELECT DISTINCT file_id, m.sector, m.area, verdict, cal_year * 4 + cal_quarter - 1 AS quarter_no
    FROM main_typed m JOIN main_verdicts USING (file_id) JOIN calendar_days d ON d.date_key = m.row_date
    WHERE m.area IS NOT NULL
), owed AS (
    SELECT sector, area, unnest(generate_series(min(quarter_no), max(quarter_no))) AS quarter_no
    FROM covered GROUP BY sector, area
)
SELECT sector, area, (quarter_no // 4)::INT AS cal_year, (quarter_no % 4 + 1)::INT AS cal_quarter,
    count(file_id) AS rejected_files, if(count(file_id) > 0, 'rejected', 'not_sent') AS reason
FROM owed LEFT JOIN covered USING (sector, area, quarter_no)
GROUP BY sector, area, quarter_no
HAVING count(*) FILTER (verdict = 'accepted') = 0
