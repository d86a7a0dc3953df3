WITH monthly AS (
    SELECT region_name, month_start, sum(renewable) AS mw FROM ${observations} GROUP BY ALL
), paired AS (
    SELECT this.*, other.mw AS other_mw,
           date_diff('month', other.month_start, this.month_start) AS age
    FROM monthly AS this
    JOIN monthly AS other ON this.region_name IS NOT DISTINCT FROM other.region_name
)
SELECT region_name, month_start, max(mw) AS renewable_mw,
       max(other_mw) FILTER (age = 12) AS year_ago_mw,
       max(mw / other_mw) FILTER (age = 12 AND other_mw > 0) AS growth_factor,
       avg(other_mw) FILTER (age BETWEEN 0 AND 11) AS trailing_mean_mw,
       CAST(count(*) FILTER (age BETWEEN 0 AND 11) AS INTEGER) AS months_in_mean
FROM paired
GROUP BY region_name, month_start
