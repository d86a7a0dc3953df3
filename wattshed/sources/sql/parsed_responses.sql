-- Every response with its `answer`, if that is valid JSON, and its `records`, if it is usable.
WITH answers AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS answer
    FROM api_responses
), opened AS (
    SELECT *,
           CASE WHEN json_type(answer, '$.records') = 'ARRAY'
                THEN json_extract(answer, '$.records[*]') END AS records
    FROM answers
)
SELECT *, len([r FOR r IN records IF json_type(r) = 'OBJECT']) AS record_count
FROM opened
