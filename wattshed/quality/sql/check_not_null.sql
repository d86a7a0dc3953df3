SELECT column_name, month, municipalityno, municipality_name, region_name
FROM (
    SELECT *,
           unnest(['municipalityno', 'month', 'region_name', 'renewable_percentage'])
               AS column_name,
           unnest([municipalityno IS NULL, month IS NULL, region_name IS NULL,
                   renewable_percentage IS NULL]) AS is_null
    FROM ${enriched_capacity}
)
WHERE is_null
