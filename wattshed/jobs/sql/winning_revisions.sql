SELECT * FROM ${keyed_revisions}
QUALIFY row_number() OVER (
    PARTITION BY municipalityno, month_date ORDER BY published_at DESC, revision_id DESC
) = 1
