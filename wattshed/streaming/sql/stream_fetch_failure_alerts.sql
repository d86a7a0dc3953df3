SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start,
       count(*) AS attempts, count(*) - count(record_count) AS failures,
       CAST(coalesce(sum(record_count), 0) AS BIGINT) AS records_received,
       failures * 5 >= attempts AS is_alert
FROM ${parsed_responses}
GROUP BY window_start
