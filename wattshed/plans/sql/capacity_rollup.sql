SELECT month_start,
       CASE WHEN grouping(region_name) = 1 THEN 'nation'
            WHEN grouping(municipalityno) = 1 THEN 'region'
            ELSE 'municipality' END AS area_level,
       region_name, municipalityno, count(*) AS municipalities, sum(renewable) AS renewable_mw,
       sum(thermal) AS thermal_mw, ${summed_renewable_percentage} AS renewable_percentage
FROM ${observations}
GROUP BY month_start, ROLLUP (region_name, municipalityno)
