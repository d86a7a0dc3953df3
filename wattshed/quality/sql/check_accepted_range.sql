SELECT month, municipalityno, region_name,
       total_thermal_capacity_mw, total_renewable_capacity_mw, renewable_percentage
FROM ${enriched_capacity}
WHERE renewable_percentage < 0 OR renewable_percentage > 100
