WITH RECURSIVE records AS (
    SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS run_date, month_date FROM ${typed_records}
), pages AS (
    SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS run_date,
           count(record_count) = 0 AS failed
    FROM ${parsed_responses}
    GROUP BY run_date, fetch_id, page_offset
), days AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no, bool_or(failed) AS failed,
           (SELECT max(month_date) FROM records WHERE records.run_date = pages.run_date) AS newest
    FROM pages
    GROUP BY run_date
), logged(run_no, last_logged) AS (
    SELECT CAST(1 AS BIGINT), CAST(NULL AS DATE)
    UNION ALL
    SELECT run_no + 1,
           CASE WHEN NOT failed AND newest > coalesce(last_logged, run_date - 90) THEN newest
                ELSE last_logged END
    FROM logged JOIN days USING (run_no)
), runs AS (
    SELECT run_date, failed, cursor_date, count(records.run_date) AS records_seen,
           count(*) FILTER (NOT failed AND month_date > cursor_date) AS rows_loaded,
           max(month_date) FILTER (NOT failed AND month_date > cursor_date) AS logged_date
    FROM (
        SELECT *, coalesce(last_logged, run_date - 90) AS cursor_date
        FROM days JOIN logged USING (run_no)
    )
    LEFT JOIN records USING (run_date)
    GROUP BY run_date, failed, cursor_date
)
SELECT run_date,
       CASE WHEN failed THEN 'failed' WHEN rows_loaded > 0 THEN 'loaded' ELSE 'empty' END
           AS outcome,
       cursor_date, records_seen, rows_loaded, logged_date,
       CAST(sum(rows_loaded) OVER (ORDER BY run_date) AS BIGINT) AS table_rows
FROM runs
