WITH newest AS (
    SELECT * FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY pipeline_name ORDER BY updated_at DESC, last_processed_date DESC NULLS LAST
    ) = 1
)
SELECT pipeline_name, coalesce(last_processed_date, DATE '2026-10-05' - 90) AS cursor_date,
       last_processed_date IS NULL AS used_fallback, updated_at
FROM newest FULL JOIN (SELECT 'capacity_pipeline' AS pipeline_name) USING (pipeline_name)
