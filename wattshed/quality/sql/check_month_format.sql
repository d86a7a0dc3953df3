SELECT month,
       CASE WHEN regexp_matches(month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'impossible_date'
            ELSE 'wrong_format' END AS reason,
       count(*) AS row_count, count(DISTINCT municipalityno) AS municipalities
FROM ${dated_facts}
WHERE month IS NOT NULL AND month_date IS NULL
GROUP BY month
