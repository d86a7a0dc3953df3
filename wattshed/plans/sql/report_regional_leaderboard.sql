SELECT *,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY renewable_percentage DESC NULLS LAST)
            AS INTEGER) AS share_rank,
       month_start = max(month_start) OVER () AS is_latest
FROM (
    SELECT month_start, region_name, count(*) AS municipalities, sum(renewable) AS renewable_mw,
           sum(thermal) AS thermal_mw, ${summed_renewable_percentage} AS renewable_percentage
    FROM ${observations}
    GROUP BY month_start, region_name
)
