SELECT file_id, row_no, sector, project_key, date_key, city, district, grade,
    title_case(clean(c['product_code'])) AS product_code,
    as_number(c['gfa']) AS gfa, as_number(c['nsa']) AS nsa, as_number(c['la']) AS la,
    as_number(c['discount']) AS discount, as_number(c['primary_price_gfa']) AS primary_price_gfa
FROM product_rows
WHERE is_for_sale(sector)
QUALIFY NOT bool_or(repeated OR missed OR project_key IS NULL) OVER (PARTITION BY file_id)
