WITH variants AS (
    SELECT month_date, * EXCLUDE (month_date, month_start), count(*) AS n
    FROM ${keyed_facts}
    GROUP BY ALL
), scored AS (
    SELECT *, list_count([*COLUMNS('capacity|^number')]) AS filled FROM variants
)
SELECT * EXCLUDE (n, filled),
       CAST(sum(n) OVER same_key AS BIGINT) AS copies, count(*) OVER same_key AS variants
FROM scored
WINDOW same_key AS (PARTITION BY municipalityno, month_date)
QUALIFY row_number() OVER (
    same_key
    ORDER BY filled DESC, capacityge100mw DESC NULLS LAST, capacitylt100mw DESC NULLS LAST,
             offshorewindcapacity DESC NULLS LAST, onshorewindcapacity DESC NULLS LAST,
             solarpowercapacity DESC NULLS LAST, numbergenerationunitsge100mw DESC NULLS LAST,
             numbergenerationunitslt100mw DESC NULLS LAST,
             numberoffshorewindgenerators DESC NULLS LAST,
             numberonshorewindgenerators DESC NULLS LAST, numbersolarpanels DESC NULLS LAST,
             month DESC
) = 1
