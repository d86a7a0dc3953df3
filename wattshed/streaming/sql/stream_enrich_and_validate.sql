WITH enriched AS (
    SELECT DISTINCT revision_id, month, municipalityno, region_name,
           ${renewable_percentage_or_zero} AS renewable_percentage
    FROM capacity_revisions LEFT JOIN ${code_labels} USING (municipalityno)
), judged AS (
    SELECT *, [
        CASE WHEN municipalityno IS NULL THEN 'code_null' END,
        CASE WHEN municipalityno IS NOT NULL
              AND municipalityno NOT IN (SELECT municipality_code FROM accepted_codes)
             THEN 'code_not_accepted' END,
        CASE WHEN month IS NULL THEN 'month_null' END,
        CASE WHEN region_name IS NULL THEN 'region_null' END,
        CASE WHEN region_name IS NOT NULL
              AND region_name NOT IN (SELECT region_name FROM accepted_regions)
             THEN 'region_not_accepted' END,
        CASE WHEN renewable_percentage NOT BETWEEN 0 AND 100 THEN 'share_out_of_range' END
    ] AS results
    FROM enriched
)
SELECT * EXCLUDE (results), [name FOR name IN results IF name IS NOT NULL] AS failed_rules,
       CASE WHEN list_count(results) = 0 THEN 'published' ELSE 'quarantine' END AS destination
FROM judged
