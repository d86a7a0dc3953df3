-- Every month from each code's first in the relation `reported` to the latest of any code.
SELECT municipalityno,
       CAST(unnest(generate_series(min(month_start), (SELECT max(month_start) FROM reported),
                                   INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM reported
GROUP BY municipalityno
