SELECT municipalityno, month, row_count,
       row_count // greatest(mapping_rows, 1) AS fact_rows, mapping_rows
FROM (
    SELECT municipalityno, month, count(*) AS row_count,
           (SELECT count(*) FROM municipality_region_mapping
            WHERE municipality_code = municipalityno) AS mapping_rows
    FROM ${enriched_capacity}
    GROUP BY municipalityno, month
)
WHERE row_count > 1
