WITH bands AS (
    SELECT municipalityno, CAST(year(month_start) AS INTEGER) AS calendar_year,
           arg_max(CASE WHEN share >= 100 THEN 100 WHEN share >= 75 THEN 75
                        WHEN share >= 50 THEN 50 WHEN share >= 25 THEN 25 ELSE 0 END,
                   month_start) AS band
    FROM ${observations}
    WHERE total > 0
    GROUP BY ALL
), moves AS (
    SELECT later.calendar_year, earlier.band AS from_band, later.band AS to_band,
           count(*) AS municipalities
    FROM bands AS later
    JOIN bands AS earlier
        ON later.municipalityno = earlier.municipalityno
       AND later.calendar_year = earlier.calendar_year + 1
    GROUP BY ALL
)
SELECT *,
       municipalities / sum(municipalities) OVER (PARTITION BY calendar_year, from_band)
           AS fraction_of_band
FROM moves
