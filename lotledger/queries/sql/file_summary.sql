SELECT file_id, sector, area, city, date_key, modified_at, modified_by, record_count, stock, taken, price,
    total_supply, available_units, quarterly_sales, unit_primary_price, occupancy
FROM file_summaries
