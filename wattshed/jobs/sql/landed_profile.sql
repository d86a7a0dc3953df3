SELECT count(*) AS rows_loaded, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT municipalityno) AS municipalities
FROM ${typed_records}
