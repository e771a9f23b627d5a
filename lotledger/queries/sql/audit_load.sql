SELECT * FROM main_audit
