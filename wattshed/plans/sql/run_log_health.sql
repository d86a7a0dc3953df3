WITH entries AS (
    SELECT DISTINCT *, date_trunc('month', last_run_timestamp AT TIME ZONE 'UTC') AS run_month
    FROM run_log
), rewinds AS (
    SELECT pipeline_name FROM entries
    WHERE last_processed_date IS NOT NULL
    QUALIFY last_processed_date < lag(last_processed_date) OVER (
        PARTITION BY pipeline_name ORDER BY updated_at, last_processed_date
    )
)
SELECT pipeline_name, count(*) AS entries,
       CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS total_rows_loaded,
       max(last_run_timestamp) AS last_run_at,
       CAST(date_diff('month', min(run_month), max(run_month)) + 1 - count(DISTINCT run_month)
            AS INTEGER) AS missed_months,
       (SELECT count(*) FROM rewinds WHERE rewinds.pipeline_name = entries.pipeline_name)
           AS cursor_rewinds,
       max(last_run_timestamp) < TIMESTAMPTZ '2026-10-05 09:00:00+00' AS is_overdue
FROM entries
GROUP BY pipeline_name
