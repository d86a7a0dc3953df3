SELECT ${capacity_cursor} AS cursor_date, count(*) AS record_count,
       count(new_date) AS new_records, max(new_date) AS next_cursor
FROM (
    SELECT CASE WHEN month_date > ${capacity_cursor} THEN month_date END AS new_date
    FROM ${typed_records}
)
