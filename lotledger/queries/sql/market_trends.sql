WITH counted AS (
    SELECT f.*, cal_year, cal_quarter, p.project_city_name AS city
    FROM current_facts f JOIN calendar_days USING (date_key) JOIN projects p USING (project_key)
    QUALIFY row_number() OVER (
        PARTITION BY project_key, cal_year, cal_quarter ORDER BY f.date_key DESC, f.import_date DESC, surrogate_id DESC
    ) = 1
), quarters AS (
    SELECT sector, city, cal_year, cal_quarter, cal_year * 4 + cal_quarter AS quarter_no,
        count(*) AS project_count,
        sum(c.stock) AS stock,
        sum(taken) FILTER (c.stock > 0) / sum(c.stock) FILTER (c.stock > 0 AND taken IS NOT NULL) AS take_up,
        sum(c.price * c.stock) FILTER (c.stock > 0) / sum(c.stock) FILTER (c.stock > 0 AND c.price IS NOT NULL) AS price
    FROM counted c
    GROUP BY sector, city, cal_year, cal_quarter
)
SELECT q.* EXCLUDE (quarter_no),
    q.price / nullif(a.price, 0) AS price_vs_quarter, q.price / nullif(b.price, 0) AS price_vs_year
FROM quarters q
LEFT JOIN quarters a ON [a.sector, a.city] = [q.sector, q.city] AND a.quarter_no = q.quarter_no - 1
LEFT JOIN quarters b ON [b.sector, b.city] = [q.sector, q.city] AND b.quarter_no = q.quarter_no - 4
