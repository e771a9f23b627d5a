SELECT * FROM header_differences
