SELECT municipalityno, month_date, count(*) AS deliveries, min(fetched_at) AS first_fetched_at,
       CAST(CAST(min(fetched_at) AT TIME ZONE 'UTC' AS DATE) - month_date AS INTEGER) AS days_late
FROM ${typed_records} ANTI JOIN ${keyed_facts} USING (municipalityno, month_date)
WHERE municipalityno IS NOT NULL AND month_date <= ${capacity_cursor}
GROUP BY municipalityno, month_date
