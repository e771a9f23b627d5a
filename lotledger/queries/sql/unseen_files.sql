SELECT file_id, file_name, folder, modified_at
FROM listed_files
WHERE folder LIKE 'inbox/%' AND file_name NOT IN (SELECT file_name FROM listed_files WHERE folder LIKE 'archive/%')
