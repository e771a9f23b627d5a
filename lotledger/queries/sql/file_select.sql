SELECT term, file_id, folder, base_name
FROM (VALUES ('lam'), ('DIEN'), ('an'), ('zzz')) asked (term)
LEFT JOIN listed_files
    ON feed IN ('OFFICE', 'RETAIL', 'APARTMENT')
    AND contains(lower(regexp_extract(folder, '^inbox/Main sector/([^/]*)(/2024/Q1)?$', 1)), lower(term))
