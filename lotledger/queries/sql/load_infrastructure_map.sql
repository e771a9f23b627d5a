SELECT file_id, row_no, column_name, cell FROM sheet_cells WHERE feed = 'INFRAMAP' AND cell IS NOT NULL
