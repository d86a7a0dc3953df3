WITH instant AS (SELECT TIMESTAMPTZ '2026-07-01 00:00:00+00'),
logged AS (
    SELECT last_processed_date FROM run_log
    WHERE pipeline_name = 'capacity_pipeline' AND updated_at <= (FROM instant)
    ORDER BY updated_at DESC, last_processed_date DESC NULLS LAST
    LIMIT 1
), winners AS (
    SELECT * FROM ${keyed_revisions}
    WHERE received_at <= (FROM instant)
    QUALIFY row_number() OVER (
        PARTITION BY municipalityno, month_date ORDER BY published_at DESC, revision_id DESC
    ) = 1
)
SELECT * EXCLUDE (month_date, month_start)
FROM ${dated_facts} ANTI JOIN winners USING (municipalityno, month_date)
WHERE month_date <= coalesce((FROM logged), DATE '2026-07-01' - 90)
UNION ALL BY NAME
SELECT * EXCLUDE (month_date, published_at, received_at) FROM winners
