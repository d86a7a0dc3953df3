SELECT municipalityno, month_start,
       CAST(date_diff('month', month_start, max(month_start) OVER ()) AS INTEGER) AS months_behind,
       region_name, renewable AS renewable_mw, thermal AS thermal_mw, share AS renewable_percentage,
       rank() OVER (ORDER BY share DESC NULLS LAST) AS share_rank
FROM (
    SELECT * FROM ${observations}
    QUALIFY month_start = max(month_start) OVER (PARTITION BY municipalityno)
)
