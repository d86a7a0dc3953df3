WITH requested AS (
    SELECT fetch_id, count(*) AS attempts, count(DISTINCT page_offset) AS pages_requested
    FROM api_responses
    GROUP BY fetch_id
), received AS (
    SELECT fetch_id, count(*) AS pages, sum(record_count) AS records
    FROM ${first_usable_attempts}
    GROUP BY fetch_id
), missing AS (
    SELECT fetch_id, count(*) AS positions FROM ${missing_positions} GROUP BY fetch_id
)
SELECT fetch_id, attempts, pages_requested, pages_requested - coalesce(pages, 0) AS pages_failed,
       CAST(coalesce(records, 0) AS BIGINT) AS records_read, announced_total,
       CASE WHEN announced_total IS NOT NULL THEN coalesce(positions, 0) END AS missing_records,
       coalesce(missing_records = 0, false) AS is_complete
FROM requested
LEFT JOIN received USING (fetch_id)
LEFT JOIN ${announced_totals} USING (fetch_id)
LEFT JOIN missing USING (fetch_id)
