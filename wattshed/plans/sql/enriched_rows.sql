-- The enriched model of the relations `facts` and `mapping`.
SELECT month, municipalityno,
       municipality_name, municipality_name_danish, region_name, region_name_danish,
       facts.* EXCLUDE (month, municipalityno),
       ${thermal_mw} AS total_thermal_capacity_mw,
       ${renewable_mw} AS total_renewable_capacity_mw,
       ${renewable_percentage_or_zero} AS renewable_percentage
FROM facts LEFT JOIN mapping ON municipalityno = municipality_code
