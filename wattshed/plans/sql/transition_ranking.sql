SELECT *, rank() OVER (ORDER BY change_points DESC) AS change_rank,
       last_percentage < 50 AS still_thermal
FROM (
    SELECT municipalityno, min(month_start) AS first_month, max(month_start) AS last_month,
           arg_min(share, month_start) AS first_percentage,
           arg_max(share, month_start) AS last_percentage,
           round(last_percentage - first_percentage, 2) AS change_points
    FROM ${observations}
    WHERE total > 0
    GROUP BY municipalityno
    HAVING count(*) >= 2
)
