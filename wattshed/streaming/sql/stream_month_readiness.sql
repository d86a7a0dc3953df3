WITH reports AS (
    SELECT CAST(date_trunc('month', month_date) AS DATE) AS month_start, municipalityno,
           min(fetched_at) AS reported_at
    FROM ${typed_records}
    WHERE month_date IS NOT NULL
      AND municipalityno IN (SELECT municipality_code FROM accepted_codes)
    GROUP BY ALL
), counted AS (
    SELECT *,
           4 * count(*) OVER (PARTITION BY month_start ORDER BY reported_at)
               >= 3 * (SELECT count(DISTINCT municipality_code) FROM accepted_codes) AS is_enough
    FROM reports
)
SELECT month_start, count(*) AS codes_reported, min(reported_at) AS first_report_at,
       min(reported_at) FILTER (is_enough) AS ready_at
FROM counted
GROUP BY month_start
