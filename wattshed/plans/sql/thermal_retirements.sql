SELECT municipalityno, month_start, capacity_name,
       lag(mw) OVER series AS before_mw, mw AS after_mw,
       coalesce(max(mw) OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                < lag(mw) OVER series, true) AS is_lasting,
       lag(renewable) OVER series AS renewable_before_mw,
       last_value(renewable) OVER (series RANGE BETWEEN CURRENT ROW AND INTERVAL 12 MONTH FOLLOWING)
           AS renewable_year_later_mw
FROM ${observed_capacities}
WHERE capacity_name IN ('capacityge100mw', 'capacitylt100mw')
WINDOW series AS (PARTITION BY municipalityno, capacity_name ORDER BY month_start)
QUALIFY after_mw < before_mw AND after_mw >= 0
