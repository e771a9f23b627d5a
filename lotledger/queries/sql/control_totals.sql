SELECT * FROM main_totals
