SELECT DISTINCT *
FROM (SELECT *, ${month_date} AS month_date FROM capacity_revisions)
WHERE municipalityno IS NOT NULL AND month_date IS NOT NULL
