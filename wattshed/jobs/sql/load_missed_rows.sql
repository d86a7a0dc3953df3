SELECT unnest(fact)
FROM (
    SELECT * FROM ${typed_records}
    SEMI JOIN ${rows_missed_by_cursor} USING (municipalityno, month_date)
    QUALIFY row_number() OVER (
        PARTITION BY municipalityno, month_date
        ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
)
