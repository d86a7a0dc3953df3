SELECT response_id, fetch_id,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status != 200 THEN 'http_error'
            WHEN answer IS NULL THEN 'malformed_json'
            WHEN records IS NULL THEN 'missing_records'
            WHEN record_count = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       record_count
FROM ${parsed_responses}
