WITH files AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+')
               AS lines
    FROM mapping_csv_files
), records AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line FROM files
), split AS (
    SELECT file_id, row_no,
           [nullif(replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), '')
            FOR field IN regexp_extract_all(',' || line, ',(("[^"]*"|[^",])*)', 1)] AS fields
    FROM records
    WHERE row_no > 0
)
SELECT file_id, row_no, CAST(len(fields) AS INTEGER) AS field_count, len(fields) = 6 AS accepted,
       CASE WHEN accepted THEN fields[1] END AS municipality_code,
       CASE WHEN accepted THEN fields[2] END AS municipality_name,
       CASE WHEN accepted THEN fields[3] END AS municipality_name_danish,
       CASE WHEN accepted THEN fields[4] END AS region_code,
       CASE WHEN accepted THEN fields[5] END AS region_name,
       CASE WHEN accepted THEN fields[6] END AS region_name_danish
FROM split
