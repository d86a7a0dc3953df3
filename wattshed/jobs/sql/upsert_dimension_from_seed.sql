WITH seeded AS (
    SELECT municipality_code, struct_pack(*COLUMNS('_name|^region_code')) AS seed_row
    FROM ${source_csv_seed}
    QUALIFY row_number() OVER (
        PARTITION BY municipality_code ORDER BY file_id DESC, row_no DESC
    ) = 1
), held AS (
    SELECT municipality_code, struct_pack(*COLUMNS('_name|^region_code')) AS held_row
    FROM municipality_region_mapping
    QUALIFY row_number() OVER (
        PARTITION BY municipality_code
        ORDER BY municipality_name NULLS LAST, municipality_name_danish NULLS LAST,
                 region_code NULLS LAST, region_name NULLS LAST, region_name_danish NULLS LAST
    ) = 1
)
SELECT municipality_code, unnest(coalesce(seed_row, held_row)),
       CASE WHEN held_row IS NULL THEN 'inserted'
            WHEN seed_row IS NULL THEN 'retained'
            WHEN seed_row IS NOT DISTINCT FROM held_row THEN 'unchanged'
            ELSE 'updated' END AS change_kind,
       held_row.region_name AS previous_region_name
FROM seeded FULL JOIN held USING (municipality_code)
WHERE municipality_code IS NOT NULL
