-- A revised key has one row after the merge, so only unrevised keys need the repair.
WITH facts AS (
    SELECT * EXCLUDE (month_date, copies, variants)
    FROM ${repair_repeated_keys} ANTI JOIN ${winning_revisions} USING (municipalityno, month_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (month_date, published_at, received_at) FROM ${winning_revisions}
), mapping AS (FROM ${upsert_dimension_from_seed})
SELECT * EXCLUDE (revision_id), revision_id
FROM ${enriched_rows}
WHERE municipalityno IN (SELECT municipality_code FROM accepted_codes)
  AND region_name IN (SELECT region_name FROM accepted_regions)
  AND renewable_percentage BETWEEN 0 AND 100
