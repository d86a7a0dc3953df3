-- The real yyyy-MM-dd date that the column `month` starts with, else null.
CASE WHEN regexp_matches(month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND month >= '0001'
     THEN try_cast(left(month, 10) AS DATE) END
