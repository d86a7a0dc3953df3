WITH facts AS (FROM capacity_per_municipality), mapping AS (FROM municipality_region_mapping)
SELECT * FROM ${enriched_rows}
ORDER BY month DESC NULLS LAST, region_name NULLS FIRST, municipality_name NULLS FIRST
