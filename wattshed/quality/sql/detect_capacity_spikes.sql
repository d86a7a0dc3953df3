SELECT municipalityno, month_start, capacity_name, mw AS reported_mw,
       median(mw) OVER (series ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS expected_mw
FROM ${observed_capacities}
WINDOW series AS (PARTITION BY municipalityno, capacity_name ORDER BY month_start)
QUALIFY lag(mw, 2) OVER series IS NOT NULL AND lead(mw, 2) OVER series IS NOT NULL
    AND expected_mw > 0 AND (mw > 4 * expected_mw OR mw < expected_mw / 4)
