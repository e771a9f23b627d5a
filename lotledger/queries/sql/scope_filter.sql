SELECT * FROM market_sums
WHERE (sector = 'OFFICE' AND cal_year = 2023)
    OR (city = 'Lam Khue' AND cal_quarter = 4)
    OR (sector = 'HOTEL' AND city = 'Bach Dien' AND cal_year = 2022 AND cal_quarter = 1)
    OR (cal_year = 2023 AND cal_quarter = 4)
