WITH ranked AS (
    SELECT *, ${total_mw} AS total_mw,
           rank() OVER (PARTITION BY municipalityno, month_date
                        ORDER BY published_at, revision_id) AS newness
    FROM ${keyed_revisions}
    WHERE ${total_mw} IS NOT NULL
), became_current AS (
    SELECT * FROM ranked
    QUALIFY newness = max(newness) OVER (
        PARTITION BY municipalityno, month_date ORDER BY received_at, revision_id
    )
)
SELECT revision_id, municipalityno, month_date,
       lag(revision_id) OVER history AS previous_revision_id,
       lag(total_mw) OVER history AS previous_total_mw, total_mw
FROM became_current
WINDOW history AS (PARTITION BY municipalityno, month_date ORDER BY newness)
QUALIFY abs(total_mw - previous_total_mw) > 0.05 * abs(previous_total_mw)
