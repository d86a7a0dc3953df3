WITH dated AS (
    SELECT *, municipalityno AS municipality_code,
           (SELECT max(edition_date) FROM mapping_editions WHERE edition_date <= month_date)
               AS edition_date
    FROM ${dated_facts}
)
SELECT month, municipalityno, edition_date, municipality_name, region_name,
       ${thermal_mw} AS total_thermal_capacity_mw, ${renewable_mw} AS total_renewable_capacity_mw
FROM dated LEFT JOIN ${edition_entries} USING (edition_date, municipality_code)
