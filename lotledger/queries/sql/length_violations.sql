SELECT * FROM overlong_columns
