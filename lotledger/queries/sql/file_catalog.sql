SELECT file_id, file_name, feed, sector, area, name_date,
    if(contains(base_name, '.'), lower(string_split(base_name, '.')[-1]), NULL) AS extension,
    segments[2] AS family,
    list_filter(segments, lambda part: regexp_full_match(part, '[0-9]{4}'))[1]::INT AS folder_year,
    list_filter(segments, lambda part: regexp_full_match(part, 'Q[1-4]'))[1][2]::INT AS folder_quarter,
    modified_at, modified_by
FROM (SELECT *, string_split(folder, '/') AS segments FROM listed_files)
