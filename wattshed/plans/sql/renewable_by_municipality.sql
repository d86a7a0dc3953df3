WITH facts AS (FROM capacity_per_municipality)
SELECT * FROM ${municipality_totals} ORDER BY renewable_percentage DESC NULLS LAST
