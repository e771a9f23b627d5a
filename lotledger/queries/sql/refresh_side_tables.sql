SELECT file_id, row_no, 'schools' AS target_table, as_label(c['school_name']) AS entry_name,
    as_label(c['location']) AS detail
FROM sheet_maps WHERE feed = 'EDUCATION'
UNION ALL
SELECT file_id, row_no, 'case_study', c['site_name'], c['note'] FROM sheet_maps WHERE feed = 'CASESTUDY'
