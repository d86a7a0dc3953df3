SELECT fetch_id, min(position) AS first_position, count(*) AS missing_records
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY fetch_id ORDER BY position) AS gap
    FROM ${missing_positions}
)
GROUP BY fetch_id, gap
