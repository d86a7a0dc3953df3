SELECT * FROM capacity_per_municipality ORDER BY ALL NULLS FIRST LIMIT 3
