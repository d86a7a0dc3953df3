WITH enriched AS ${enriched_capacity}
SELECT 'municipalityno' AS column_name, municipalityno AS bad_value, count(*) AS row_count
FROM enriched
WHERE municipalityno IS NOT NULL
  AND municipalityno NOT IN (SELECT municipality_code FROM accepted_codes)
GROUP BY municipalityno
UNION ALL
SELECT 'region_name', region_name, count(*)
FROM enriched
WHERE region_name IS NOT NULL AND region_name NOT IN (SELECT region_name FROM accepted_regions)
GROUP BY region_name
