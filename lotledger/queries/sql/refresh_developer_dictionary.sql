SELECT entry_id, sector, folded(tidy(raw_value)) AS raw_value, coalesce(update_value, cleaned_value) AS cleaned_value,
    if(update_value IS NULL, last_update, TIMESTAMP '2025-07-01') AS last_update, update_value IS NOT NULL AS edited
FROM dictionary_entries
WHERE domain_name = 'Developer' AND tidy(raw_value) IS NOT NULL
