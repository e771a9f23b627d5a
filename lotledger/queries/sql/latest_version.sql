SELECT surrogate_id, file_name, import_date, sector, project_key, date_key, stock, taken, price FROM current_facts
