WITH starts AS (
    SELECT fetch_id, min(fetched_at) AS started_at FROM api_responses GROUP BY fetch_id
), cursors AS (
    SELECT fetch_id,
           coalesce(
               (SELECT last_processed_date FROM run_log
                WHERE pipeline_name = 'capacity_pipeline' AND updated_at < started_at
                ORDER BY updated_at DESC, last_processed_date DESC NULLS LAST
                LIMIT 1),
               CAST(started_at AT TIME ZONE 'UTC' AS DATE) - 90
           ) AS cursor_date
    FROM starts
)
SELECT fetch_id, count(response_id) AS record_count,
       count(DISTINCT municipalityno) AS municipalities,
       min(month) AS first_month, max(month) AS last_month, cursor_date,
       count(*) FILTER (month_date > cursor_date) AS new_records,
       max(month_date) FILTER (month_date > cursor_date) AS next_cursor
FROM cursors LEFT JOIN ${typed_records} USING (fetch_id)
GROUP BY fetch_id, cursor_date
