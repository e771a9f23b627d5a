SELECT * FROM fact_totals
