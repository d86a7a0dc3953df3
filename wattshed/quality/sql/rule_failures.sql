-- The failures of the eight data tests on the relation `enriched`.
SELECT 'not_null' AS rule_name, 'municipalityno' AS column_name, count(*) AS failures
FROM enriched WHERE municipalityno IS NULL
UNION ALL
SELECT 'not_null', 'month', count(*) FROM enriched WHERE month IS NULL
UNION ALL
SELECT 'not_null', 'renewable_percentage', count(*) FROM enriched WHERE renewable_percentage IS NULL
UNION ALL
SELECT 'not_null', 'region_name', count(*) FROM enriched WHERE region_name IS NULL
UNION ALL
SELECT 'accepted_values', 'municipalityno', count(DISTINCT municipalityno)
FROM enriched WHERE municipalityno NOT IN (SELECT municipality_code FROM accepted_codes)
UNION ALL
SELECT 'accepted_values', 'region_name', count(DISTINCT region_name)
FROM enriched WHERE region_name NOT IN (SELECT region_name FROM accepted_regions)
UNION ALL
SELECT 'accepted_range', 'renewable_percentage', count(*)
FROM enriched WHERE renewable_percentage NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'unique_combination', 'municipalityno,month', count(*)
FROM (SELECT 1 FROM enriched GROUP BY municipalityno, month HAVING count(*) > 1)
