SELECT feed, column_name, count(*) AS row_count, count(*) - count(clean(cell)) AS missing_count,
    max(length(cell))::INT AS longest, count(DISTINCT match_form(clean(cell))) AS distinct_values
FROM sheet_cells
GROUP BY feed, column_name
