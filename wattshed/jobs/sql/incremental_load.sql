SELECT * FROM capacity_per_municipality
UNION ALL
SELECT unnest(fact) FROM ${records_to_append}
