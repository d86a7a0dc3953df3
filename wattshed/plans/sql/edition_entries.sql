-- The least row of each code in each edition.
SELECT * FROM mapping_editions
WHERE municipality_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY edition_date, municipality_code
    ORDER BY municipality_name NULLS LAST, municipality_name_danish NULLS LAST,
             region_code NULLS LAST, region_name NULLS LAST, region_name_danish NULLS LAST
) = 1
