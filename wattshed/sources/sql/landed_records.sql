SELECT response_id, fetch_id, fetched_at, CAST(position AS INTEGER) AS position, unnest(fact)
FROM ${typed_records}
