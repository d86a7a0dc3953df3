SELECT fetch_id, field_name,
       count(*) FILTER (text IS NULL) AS missing_values,
       count(number) AS parsed_values,
       count(*) FILTER (text IS NOT NULL AND number IS NULL) AS unparsable_values,
       count(*) FILTER (number < 0) AS negative_values,
       count(*) FILTER (field_name LIKE 'Number%' AND number != trunc(number)) AS truncated_values
FROM (
    SELECT *, ${lenient_number} AS number
    FROM (
        SELECT fetch_id, unnest(${numeric_fields}) AS field_name,
               unnest(json_extract_string(record, ${numeric_fields})) AS text
        FROM ${json_records}
    )
)
GROUP BY fetch_id, field_name
