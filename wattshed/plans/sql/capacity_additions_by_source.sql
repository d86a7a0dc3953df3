SELECT region_name, CAST(year(month_start) AS INTEGER) AS calendar_year, capacity_name,
       sum(greatest(change, 0)) AS added_mw, sum(greatest(-change, 0)) AS removed_mw,
       count(DISTINCT municipalityno) FILTER (change > 0) AS municipalities_adding
FROM (
    SELECT *,
           mw - lag(mw) OVER (PARTITION BY municipalityno, capacity_name ORDER BY month_start)
               AS change
    FROM ${observed_capacities}
)
WHERE change IS NOT NULL
GROUP BY ALL
