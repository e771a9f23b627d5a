SELECT city, district, indicator, attribute_lv1, date_key,
    arg_max(indicator_value, [file_rank, row_no]) AS latest_figure,
    arg_min(indicator_value, [file_rank, row_no]) AS first_figure,
    arg_max_null(indicator_unit, [file_rank, row_no]) AS indicator_unit,
    arg_max(file_id, [file_rank, row_no]) AS file_id,
    count(*) AS reports,
    latest_figure <> first_figure AS revised
FROM (SELECT * FROM indicator_rows QUALIFY NOT bool_or(missed) OVER (PARTITION BY file_id))
WHERE date_key IS NOT NULL AND indicator_value IS NOT NULL
GROUP BY city, district, indicator, attribute_lv1, date_key
