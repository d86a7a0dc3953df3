WITH contents AS (
    SELECT response_id,
           count(*) FILTER (month_date > ${capacity_cursor}) AS new_records,
           max(month_date) FILTER (month_date > ${capacity_cursor}) AS newest_date,
           min(month_date) < date_trunc('month', ${capacity_cursor}) AS reaches_back
    FROM ${typed_records}
    GROUP BY response_id
), pages AS (
    SELECT fetch_id, page_offset, answers.response_id,
           count(*) FILTER (
               answers.response_id IS NULL
               OR (attempts.fetched_at, attempts.response_id)
                  <= (answers.fetched_at, answers.response_id)
           ) AS requests
    FROM api_responses AS attempts
    LEFT JOIN ${first_usable_attempts} AS answers USING (fetch_id, page_offset)
    GROUP BY ALL
), stopped AS (
    SELECT *, min(page_offset) FILTER (reaches_back) OVER (PARTITION BY fetch_id) AS stop
    FROM pages LEFT JOIN contents USING (response_id)
)
SELECT fetch_id, page_offset, response_id, requests, coalesce(new_records, 0) AS new_records,
       newest_date, page_offset IS NOT DISTINCT FROM stop AS is_stop
FROM stopped
WHERE stop IS NULL OR page_offset <= stop
