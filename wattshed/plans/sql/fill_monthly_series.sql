WITH reported AS ${observations}
SELECT expected.municipalityno, expected.month_start, reported.month_start AS observed_month,
       CAST(date_diff('month', reported.month_start, expected.month_start) AS INTEGER)
           AS months_carried,
       renewable AS renewable_mw, thermal AS thermal_mw
FROM ${expected_months} AS expected
ASOF JOIN reported
    ON expected.municipalityno = reported.municipalityno
   AND expected.month_start >= reported.month_start
