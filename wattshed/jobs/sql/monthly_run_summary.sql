WITH appended AS (
    SELECT count(*) AS rows_loaded, max(month_date) AS latest_date FROM ${records_to_append}
), facts AS ${incremental_load},
mapping AS (FROM municipality_region_mapping),
enriched AS ${enriched_rows},
summary AS (
    SELECT rows_loaded, latest_date,
           (SELECT ${summed_renewable_percentage} FROM facts
            WHERE ${total_mw} IS NOT NULL
              AND date_trunc('month', ${month_date}) = date_trunc('month', latest_date))
               AS national_percentage,
           (SELECT count(*) FROM enriched) AS enriched_rows,
           (SELECT count(*) FROM ${rule_failures} WHERE failures > 0) AS rules_failed
    FROM appended
)
SELECT *, CASE WHEN rules_failed = 0 THEN 'succeeded' ELSE 'failed' END AS outcome FROM summary
