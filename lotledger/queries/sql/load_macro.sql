SELECT file_id, row_no, file_name, date_key, city, district, indicator, attribute_lv1, indicator_unit, indicator_value,
    as_label(c['source']) AS source_name, as_date(c['input_date']) AS input_date
FROM indicator_rows
QUALIFY NOT bool_or(missed) OVER (PARTITION BY file_id)
