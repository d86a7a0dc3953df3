WITH later AS (
    SELECT month_start, municipalityno, renewable, thermal, total FROM ${observations}
), earlier AS (
    SELECT * REPLACE (CAST(month_start + INTERVAL 12 MONTH AS DATE) AS month_start) FROM later
), months AS (
    FROM (SELECT month_start, sum(total) AS t FROM later GROUP BY 1 HAVING sum(total) > 0)
    JOIN (
        SELECT month_start, sum(renewable) / sum(total) AS s
        FROM earlier GROUP BY 1 HAVING sum(total) > 0
    ) USING (month_start)
), changes AS (
    SELECT month_start, municipalityno,
           CASE WHEN earlier.total IS NULL THEN 'later'
                WHEN later.total IS NULL THEN 'earlier'
                ELSE 'both' END AS observed_in,
           round(coalesce(later.renewable, 0) - coalesce(earlier.renewable, 0), 6)
               AS renewable_change_mw,
           round(coalesce(later.thermal, 0) - coalesce(earlier.thermal, 0), 6) AS thermal_change_mw
    FROM later FULL JOIN earlier USING (month_start, municipalityno)
)
SELECT changes.*,
       100 * (1 - s) * renewable_change_mw / t AS renewable_points,
       -100 * s * thermal_change_mw / t AS thermal_points
FROM changes JOIN months USING (month_start)
