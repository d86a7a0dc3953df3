SELECT month_date, unnest(fact)
FROM (
    SELECT * FROM ${records_to_append}
    WHERE municipalityno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY municipalityno, month_date ORDER BY response_id, position
    ) = 1
)
