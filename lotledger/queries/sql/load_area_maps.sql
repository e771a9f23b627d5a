SELECT file_id, row_no, lower(feed) AS target_table, as_label(c['province']) AS province,
    as_label(c['district']) AS district, if(feed = 'COMMUNE', as_label(c['ward']), NULL) AS ward,
    as_number(c['residents']) AS residents, modified_at AS file_date
FROM sheet_maps
WHERE feed IN ('COMMUNE', 'DISTRICT')
