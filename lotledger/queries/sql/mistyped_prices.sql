SELECT surrogate_id, file_name, sector, project_key, date_key, price
FROM current_facts
WHERE price > 0
QUALIFY abs(ln(price) - avg(ln(price)) OVER (PARTITION BY sector)) > ln(25)
