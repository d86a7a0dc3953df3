WITH reported AS (
    SELECT DISTINCT municipalityno, month_start FROM ${keyed_facts}
), missing AS (
    SELECT *,
           year(month_start) * 12 + month(month_start)
           - row_number() OVER (PARTITION BY municipalityno ORDER BY month_start) AS gap
    FROM (FROM ${expected_months} EXCEPT FROM reported)
)
SELECT municipalityno, min(month_start) AS gap_start, max(month_start) AS gap_end,
       CAST(count(*) AS INTEGER) AS months_missing,
       max(month_start) = (SELECT max(month_start) FROM reported) AS is_open
FROM missing
GROUP BY municipalityno, gap
