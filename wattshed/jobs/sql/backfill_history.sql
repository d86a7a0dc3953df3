SELECT CAST(date_trunc('month', month_date) AS DATE) AS month_start,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       count(DISTINCT municipalityno) FILTER (is_after) AS municipalities_after
FROM (
    SELECT month_date, municipalityno, false AS is_after FROM ${dated_facts}
    UNION ALL
    SELECT month_date, municipalityno, true FROM ${typed_records}
)
GROUP BY ALL
