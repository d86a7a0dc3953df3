WITH reports AS (
    SELECT observations.*, coalesce(lineages.lineage_code, municipalityno) AS lineage_code,
           min(month_start) OVER (PARTITION BY municipalityno) AS since
    FROM ${observations} AS observations
    LEFT JOIN ${link_renumbered_codes} AS lineages ON municipalityno = municipality_code
)
SELECT lineage_code, month_start, municipalityno, renewable AS renewable_mw,
       thermal AS thermal_mw, share AS renewable_percentage
FROM reports
QUALIFY row_number() OVER (
    PARTITION BY lineage_code, month_start ORDER BY since DESC, municipalityno DESC
) = 1
