SELECT * FROM (${gold_full_rebuild}) WHERE trip_date BETWEEN '2023-12-15' AND '2024-02-15'
UNION ALL
SELECT * FROM gold_days WHERE trip_date NOT BETWEEN '2023-12-15' AND '2024-02-15'
