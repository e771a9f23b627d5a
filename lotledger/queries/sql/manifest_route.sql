WITH names AS (
    SELECT file_name, tokens[-2] AS area, feed_named(tokens[1], tokens[2]) AS feed,
        real_day(nullif(regexp_extract(tokens[-1], '^[0-9]{8}$'), '')) AS name_day
    FROM (SELECT DISTINCT file_name, string_split(file_name, '_') AS tokens FROM market_facts)
), routes AS (
    SELECT file_name,
        CASE WHEN is_main(feed) THEN 'Main sector' WHEN feed = 'MACRO' THEN 'Macro economic' ELSE feed END AS family,
        area, year(name_day)::INT AS route_year, quarter(name_day)::INT AS route_quarter,
        'inbox/' || family || '/' || area || '/' || route_year || '/Q' || route_quarter AS folder
    FROM names
)
SELECT *,
    (SELECT arg_max(file_id, file_rank) FROM listed_files f WHERE f.folder = r.folder AND f.file_name = r.file_name)
        AS file_id
FROM routes r
