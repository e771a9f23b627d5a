SELECT * FROM main_suggestions
