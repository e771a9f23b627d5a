SELECT sector, project_city_name AS city, cal_year, list(price ORDER BY price) AS prices
FROM current_facts JOIN calendar_days USING (date_key)
WHERE price IS NOT NULL
GROUP BY ALL
