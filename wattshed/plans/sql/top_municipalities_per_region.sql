SELECT month_start, region_name, capacity_name,
       CAST(row_number() OVER (area ORDER BY mw DESC, municipalityno) AS INTEGER) AS place,
       municipalityno, mw AS capacity_mw, mw / sum(mw) OVER area AS region_fraction
FROM ${observed_capacities}
WHERE mw > 0 AND capacity_name NOT IN ('capacityge100mw', 'capacitylt100mw')
WINDOW area AS (PARTITION BY month_start, region_name, capacity_name)
QUALIFY place <= 5
