SELECT file_id, row_no, max(project_key) AS project_key, count(project_key) AS candidates
FROM main_rows
LEFT JOIN keyed_projects
    ON list_select(row_key, [1, 2, 4, 5]) = list_select(member_key, [1, 2, 4, 5])
    AND contains(row_key[3], 'an') AND contains(member_key[3], 'an')
GROUP BY file_id, row_no
