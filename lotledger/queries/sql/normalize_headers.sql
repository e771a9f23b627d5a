SELECT file_id, column_no, header_cell, column_name, CASE
    WHEN written IS NULL THEN 'unnamed'
    WHEN column_name IS NULL THEN 'repeated'
    WHEN column_name <> lower(written) THEN 'aliased'
    ELSE 'kept' END AS outcome
FROM header_places
