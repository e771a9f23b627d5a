WITH chosen AS (
    SELECT file_id, word,
        if(count(*) = 1, any_value(column_name), arg_max(column_name, column_no) FILTER (column_name NOT LIKE '%.%'))
            AS chosen_name
    FROM header_places JOIN (VALUES ('lat'), ('long')) words (word) ON contains(column_name, word)
    GROUP BY file_id, word
), amenities AS (
    SELECT file_id, row_no, if(feed = 'EDUCATION', 'school', 'route_point') AS kind,
        as_number(c[lat_column]) AS north, as_number(c[long_column]) AS east
    FROM (SELECT file_id, row_no, c FROM sheet_maps)
    JOIN (SELECT file_id, feed FROM listed_files WHERE feed IN ('EDUCATION', 'INFRAMAP')) USING (file_id)
    JOIN (SELECT file_id, chosen_name AS lat_column FROM chosen WHERE word = 'lat') USING (file_id)
    JOIN (SELECT file_id, chosen_name AS long_column FROM chosen WHERE word = 'long') USING (file_id)
), nearest AS (
    SELECT project_key, kind, file_id, row_no,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(north - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(north)) * pow(sin(radians(east - longtitude) / 2), 2)))) AS km
    FROM (FROM projects WHERE abs(latitude) <= 90 AND abs(longtitude) <= 180 AND 0 NOT IN (latitude, longtitude)),
        (FROM amenities WHERE abs(north) <= 90 AND abs(east) <= 180 AND 0 NOT IN (north, east))
    QUALIFY row_number() OVER (PARTITION BY project_key, kind ORDER BY km, file_id, row_no) = 1
)
SELECT project_key, kind, file_id, row_no, km AS distance_km
FROM (SELECT project_key, unnest(['school', 'route_point']) AS kind FROM projects)
LEFT JOIN nearest USING (project_key, kind)
