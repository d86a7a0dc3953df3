WITH source AS (
    SELECT month_date, unnest(fact)
    FROM (
        SELECT * FROM ${typed_records}
        WHERE municipalityno IS NOT NULL AND month_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY municipalityno, month_date
            ORDER BY fetched_at DESC, response_id DESC, position DESC
        ) = 1
    )
), keys AS (
    SELECT municipalityno, month_date,
           count(said) > 0 AS in_source, count(held) > 0 AS in_table,
           bool_or(said IS NOT DISTINCT FROM held) AS agrees
    FROM (SELECT municipalityno, month_date, [*COLUMNS('capacity')] AS said FROM source)
    FULL JOIN (
        SELECT municipalityno, month_date, [*COLUMNS('capacity')] AS held FROM ${keyed_facts}
    ) USING (municipalityno, month_date)
    GROUP BY ALL
)
SELECT month_date,
       count(*) FILTER (agrees) AS keys_equal,
       count(*) FILTER (in_source AND in_table AND NOT agrees) AS keys_different,
       count(*) FILTER (NOT in_table) AS only_in_source,
       count(*) FILTER (NOT in_source) AS only_in_table
FROM keys
GROUP BY month_date
