WITH facts AS (
    SELECT municipalityno AS municipality_code, count(*) AS n, max(month_date) AS last_date
    FROM ${dated_facts}
    GROUP BY municipalityno
), mapping AS (
    SELECT municipality_code, count(*) AS n FROM municipality_region_mapping GROUP BY ALL
), accepted AS (
    SELECT DISTINCT municipality_code, true AS listed FROM accepted_codes
)
SELECT municipality_code, coalesce(facts.n, 0) AS fact_rows, coalesce(mapping.n, 0) AS mapping_rows,
       coalesce(listed, false) AS is_accepted, last_date
FROM facts FULL JOIN mapping USING (municipality_code) FULL JOIN accepted USING (municipality_code)
WHERE municipality_code IS NOT NULL AND (fact_rows = 0 OR mapping_rows != 1 OR NOT is_accepted)
