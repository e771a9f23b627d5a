WITH chosen AS (
    SELECT file_id, word,
        if(count(*) = 1, any_value(column_name), arg_max(column_name, column_no) FILTER (column_name NOT LIKE '%.%'))
            AS chosen_name
    FROM header_places JOIN (VALUES ('lat'), ('long')) words (word) ON contains(column_name, word)
    GROUP BY file_id, word
), per_file AS (
    SELECT file_id, max(chosen_name) FILTER (word = 'lat') AS lat_column,
        max(chosen_name) FILTER (word = 'long') AS long_column
    FROM chosen WHERE chosen_name IS NOT NULL GROUP BY file_id
)
SELECT file_id, row_no, lat_column, long_column, as_number(c[lat_column]) AS latitude,
    as_number(c[long_column]) AS longitude
FROM sheet_maps JOIN per_file USING (file_id)
