SELECT file_id, row_no, column_no,
    if(regexp_matches(column_name, 'link|image|email'), clean(cell), title_case(clean(cell))) AS cleaned,
    if(regexp_matches(column_name, 'link|image|email'), folded(clean(cell)), as_label(cell)) AS folded
FROM sheet_cells
WHERE cell IS NOT NULL
