SELECT * FROM market_sums
