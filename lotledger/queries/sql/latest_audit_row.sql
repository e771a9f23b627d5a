SELECT sector, area, cal_year, cal_quarter, file_id, city, submissions, record_count, stock, taken, price,
    total_supply, available_units, quarterly_sales, unit_primary_price, occupancy
FROM latest_summaries
