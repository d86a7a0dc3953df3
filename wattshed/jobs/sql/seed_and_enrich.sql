WITH facts AS (FROM capacity_per_municipality), mapping AS (FROM ${source_csv_seed} WHERE accepted)
SELECT * FROM ${enriched_rows}
