SELECT as_of, sector, date_key, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    sum(stock) AS stock, sum(taken) AS taken
FROM (
    SELECT *
    FROM (SELECT unnest(['2022-01-01', '2023-01-01', '2024-01-01', '2024-06-01'])::TIMESTAMP AS as_of)
    JOIN all_facts ON import_date <= as_of
    QUALIFY import_date = max(import_date) OVER (PARTITION BY as_of, file_name))
GROUP BY ALL
