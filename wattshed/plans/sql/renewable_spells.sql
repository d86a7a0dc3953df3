WITH judged AS (
    SELECT *, share >= threshold_percentage AS reached
    FROM (SELECT *, unnest([50, 100]) AS threshold_percentage FROM ${observations} WHERE total > 0)
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY municipalityno, threshold_percentage
                              ORDER BY month_start)
           - row_number() OVER (PARTITION BY municipalityno, threshold_percentage, reached
                                ORDER BY month_start) AS spell,
           max(month_start) OVER (PARTITION BY municipalityno) AS last_month
    FROM judged
)
SELECT municipalityno, threshold_percentage, min(month_start) AS spell_start,
       max(month_start) AS spell_end, CAST(count(*) AS INTEGER) AS observations,
       bool_or(month_start = last_month) AS is_ongoing
FROM numbered
WHERE reached
GROUP BY municipalityno, threshold_percentage, spell
