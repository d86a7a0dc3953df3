-- Every record object of every usable response, with its origin.
SELECT *
FROM (
    SELECT response_id, fetch_id, fetched_at, page_offset,
           generate_subscripts(records, 1) - 1 AS position, unnest(records) AS record
    FROM ${parsed_responses}
)
WHERE json_type(record) = 'OBJECT'
