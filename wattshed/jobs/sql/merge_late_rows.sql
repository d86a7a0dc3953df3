SELECT * EXCLUDE (month_date, month_start)
FROM ${dated_facts} ANTI JOIN ${winning_revisions} USING (municipalityno, month_date)
UNION ALL BY NAME
SELECT * EXCLUDE (month_date, published_at, received_at) FROM ${winning_revisions}
