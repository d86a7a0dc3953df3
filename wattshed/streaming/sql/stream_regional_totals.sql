WITH candidates AS (
    SELECT municipalityno, month_date, max(COLUMNS('capacity'))
    FROM ${keyed_facts}
    WHERE ${total_mw} IS NOT NULL
    GROUP BY municipalityno, month_date
    UNION ALL BY NAME
    SELECT * FROM ${keyed_revisions} WHERE ${total_mw} IS NOT NULL
), in_force AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY municipalityno, month_date
        ORDER BY published_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
SELECT region_name, month_date, count(*) AS municipalities, count(revision_id) AS revised,
       sum(${renewable_mw}) AS renewable_mw, sum(${thermal_mw}) AS thermal_mw
FROM in_force LEFT JOIN ${code_labels} USING (municipalityno)
GROUP BY region_name, month_date
