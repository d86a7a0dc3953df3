WITH calendar AS (
    SELECT edition_date, row_number() OVER (ORDER BY edition_date) AS edition_no,
           lead(edition_date) OVER (ORDER BY edition_date) AS next_edition
    FROM (SELECT DISTINCT edition_date FROM mapping_editions)
), numbered AS (
    SELECT *,
           edition_no - row_number() OVER (
               PARTITION BY municipality_code, municipality_name, municipality_name_danish,
                            region_code, region_name, region_name_danish
               ORDER BY edition_no
           ) AS run
    FROM ${edition_entries} JOIN calendar USING (edition_date)
), runs AS (
    SELECT municipality_code, municipality_name, municipality_name_danish,
           region_code, region_name, region_name_danish, run,
           min(edition_date) AS valid_from, arg_max_null(next_edition, edition_date) AS valid_to
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (run),
       CAST(row_number() OVER (PARTITION BY municipality_code ORDER BY valid_from) AS INTEGER)
           AS version_no
FROM runs
