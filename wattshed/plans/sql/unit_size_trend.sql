SELECT region_name, month_start, capacity_name, count(*) AS municipalities,
       sum(reported_mw) AS total_mw, CAST(sum(unit_count) AS BIGINT) AS total_units,
       sum(reported_mw) / sum(unit_count) AS mw_per_unit
FROM ${fleets} LEFT JOIN ${code_labels} USING (municipalityno)
WHERE reported_mw > 0 AND unit_count > 0
GROUP BY region_name, month_start, capacity_name
