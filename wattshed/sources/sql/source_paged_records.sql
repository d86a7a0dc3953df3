SELECT fetch_id, page_offset, page_offset + position AS record_no, unnest(fact)
FROM ${typed_records}
WHERE response_id IN (SELECT response_id FROM ${first_usable_attempts})
