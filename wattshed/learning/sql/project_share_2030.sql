SELECT municipalityno, CAST(count(*) AS INTEGER) AS observations,
       round(regr_slope(y, x) * 12, 4) AS points_per_year,
       round(greatest(0, least(regr_intercept(y, x), 100)), 2) AS projected_percentage,
       projected_percentage = 100 AS on_course
FROM (
    SELECT municipalityno, renewable * 100 / total AS y,
           date_diff('month', DATE '2030-01-01', month_start) AS x
    FROM ${observations}
    WHERE total > 0 AND least(*COLUMNS('capacity')) >= 0
)
GROUP BY municipalityno
HAVING count(*) >= 12
