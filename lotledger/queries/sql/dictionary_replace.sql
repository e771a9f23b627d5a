SELECT file_id, row_no,
    title_case(if(entry_id IS NULL, tidy(project_district_name), cleaned_value)) AS district,
    entry_id IS NOT NULL AS replaced
FROM main_typed
LEFT JOIN dictionary_entries ON domain_name = 'District' AND match_form(raw_value) = match_form(project_district_name)
QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY entry_id DESC) = 1
