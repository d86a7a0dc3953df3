SELECT 1000 + row_number() OVER () AS row_no, *
FROM (SELECT * FROM capacity_per_municipality ORDER BY ALL NULLS FIRST LIMIT 10000 OFFSET 1000)
