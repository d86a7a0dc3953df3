SELECT municipality_code AS municipalityno,
       min(municipality_name) AS municipality_name, min(region_name) AS region_name
FROM municipality_region_mapping
GROUP BY municipality_code
