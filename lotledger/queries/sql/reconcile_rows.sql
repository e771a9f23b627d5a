WITH sides AS (
    SELECT sector, city, cal_year, cal_quarter, is_stored, sum(record_count)::BIGINT AS records,
        list_transform(
            [sum(stock), sum(taken), sum(price), sum(total_supply), sum(available_units), sum(quarterly_sales),
                sum(unit_primary_price), sum(occupancy)],
            lambda total: round(coalesce(total, 0), 4)) AS sums
    FROM (
        SELECT *, true AS is_stored FROM market_sums
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM latest_summaries)
    GROUP BY sector, city, cal_year, cal_quarter, is_stored
)
SELECT sector, city, cal_year, cal_quarter, s.records AS stored_records, f.records AS file_records,
    coalesce(s.records = f.records AND s.sums = f.sums, false) AS is_match
FROM (FROM sides WHERE is_stored) s
LEFT JOIN (FROM sides WHERE NOT is_stored) f USING (sector, city, cal_year, cal_quarter)
