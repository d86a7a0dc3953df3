-- One row per code and month: the greatest of each capacity, the totals, the share and the names.
SELECT *, ${thermal_mw} AS thermal, ${renewable_mw} AS renewable, ${total_mw} AS total,
       round(${renewable_mw} * 100 / nullif(${total_mw}, 0), 2) AS share
FROM (
    SELECT municipalityno, month_start, max(COLUMNS('capacity'))
    FROM ${keyed_facts}
    WHERE ${total_mw} IS NOT NULL
    GROUP BY municipalityno, month_start
)
LEFT JOIN ${code_labels} USING (municipalityno)
