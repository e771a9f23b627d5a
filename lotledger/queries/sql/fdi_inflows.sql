WITH stored AS (
    SELECT * FROM feed_facts WHERE feed = 'FDI'
    QUALIFY import_date = max(import_date) OVER (PARTITION BY file_name, date_key)
), broken_down AS (
    SELECT unnest(['city', 'nationality', 'industry_lv1']) AS breakdown,
        unnest([city, nationality, industry_lv1]) AS group_name, cal_year, cal_quarter,
        if(isfinite(registered_fdi), registered_fdi, 0) + if(isfinite(additional_fdi), additional_fdi, 0) AS amount
    FROM stored JOIN calendar_days USING (date_key)
), sums AS (
    SELECT breakdown, group_name, cal_year, cal_quarter, count(*) AS registrations, sum(amount) AS capital
    FROM broken_down GROUP BY ALL
)
SELECT *, sum(capital) OVER (PARTITION BY breakdown, group_name ORDER BY cal_year, cal_quarter) AS capital_to_date,
    if(sum(capital) OVER in_quarter > 0, capital / sum(capital) OVER in_quarter, NULL) AS quarter_share
FROM sums
WINDOW in_quarter AS (PARTITION BY breakdown, cal_year, cal_quarter)
