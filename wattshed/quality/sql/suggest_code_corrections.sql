WITH unmapped AS (
    SELECT municipalityno, count(*) AS fact_rows
    FROM capacity_per_municipality
    ANTI JOIN municipality_region_mapping ON municipalityno = municipality_code
    WHERE regexp_full_match(municipalityno, '\s*[0-9]+\s*')
    GROUP BY municipalityno
)
SELECT municipalityno, min(municipality_code) AS suggested_code, fact_rows
FROM unmapped
JOIN municipality_region_mapping
    ON regexp_full_match(municipality_code, '\s*[0-9]+\s*')
   AND ltrim(regexp_extract(municipalityno, '[0-9]+'), '0')
       = ltrim(regexp_extract(municipality_code, '[0-9]+'), '0')
GROUP BY municipalityno, fact_rows
HAVING count(DISTINCT municipality_code) = 1
