SELECT municipalityno, month_date, CAST(row_number() OVER history AS INTEGER) AS version_no,
       revision_id, published_at AS valid_from, lead(published_at) OVER history AS valid_to,
       ${total_mw} AS total_mw, lag(${total_mw}) OVER history AS previous_total_mw
FROM (
    SELECT * FROM ${keyed_revisions}
    QUALIFY revision_id
        = max(revision_id) OVER (PARTITION BY municipalityno, month_date, published_at)
)
WINDOW history AS (PARTITION BY municipalityno, month_date ORDER BY published_at)
