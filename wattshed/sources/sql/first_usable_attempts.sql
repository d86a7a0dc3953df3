SELECT *
FROM ${parsed_responses}
WHERE records IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id, page_offset ORDER BY fetched_at, response_id) = 1
