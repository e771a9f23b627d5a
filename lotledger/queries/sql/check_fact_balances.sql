WITH counting AS (
    SELECT *, cal_year * 4 + cal_quarter AS quarter_no
    FROM current_facts JOIN calendar_days USING (date_key)
    WHERE project_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sector, project_key, quarter_no ORDER BY date_key DESC, import_date DESC, surrogate_id DESC) = 1
), paired AS (
    SELECT c.*, p.surrogate_id AS before_id, c.stock - p.stock AS stock_change, c.taken - p.taken AS taken_change
    FROM counting c
    JOIN counting p ON p.sector = c.sector AND p.project_key = c.project_key AND p.quarter_no = c.quarter_no - 1
), checks (surrogate_id, rule_name, previous_id, stated, expected) AS (
    SELECT surrogate_id, 'remainder', NULL, vacant_area, stock - taken
    FROM counting WHERE sector IN ('RETAIL', 'OFFICE')
    UNION ALL
    SELECT surrogate_id, 'remainder', NULL, available_units, stock - taken FROM counting WHERE is_for_sale(sector)
    UNION ALL
    SELECT surrogate_id, 'supply', before_id, new_supply, stock_change
    FROM paired WHERE sector IN ('RETAIL', 'OFFICE', 'HOTEL', 'SERVICED_APARTMENT')
    UNION ALL
    SELECT surrogate_id, 'sales', before_id, quarterly_sales, taken_change FROM paired WHERE is_for_sale(sector)
)
SELECT surrogate_id, rule_name, file_name, sector, project_key, date_key, previous_id,
    coalesce(stated, 0) AS reported, expected
FROM checks JOIN counting USING (surrogate_id)
WHERE abs(coalesce(stated, 0) - expected) > 0.01::DOUBLE
