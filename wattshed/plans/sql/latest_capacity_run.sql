SELECT * FROM run_log
WHERE pipeline_name = 'capacity_pipeline'
ORDER BY updated_at DESC, last_processed_date DESC NULLS LAST, last_run_timestamp DESC,
         rows_loaded DESC NULLS LAST
LIMIT 1
