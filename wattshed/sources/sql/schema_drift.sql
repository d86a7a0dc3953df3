WITH kinds AS (
    SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, field_name,
           array_to_string(list_sort(list(DISTINCT kind)), ',') AS kinds
    FROM (
        SELECT *, CASE WHEN value_type IN ('bigint', 'double') THEN 'number'
                       WHEN value_type = 'struct' THEN 'object'
                       ELSE value_type END AS kind
        FROM ${field_types}
    )
    WHERE kind IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT fetch_date, lag(fetch_date) OVER (ORDER BY fetch_date) AS previous_date
    FROM (
        SELECT DISTINCT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date
        FROM ${json_records}
    )
), compared AS (
    SELECT days.fetch_date, field_name,
           max(kinds) FILTER (kinds.fetch_date = previous_date) AS old_kinds,
           max(kinds) FILTER (kinds.fetch_date = days.fetch_date) AS new_kinds
    FROM days JOIN kinds ON kinds.fetch_date IN (days.fetch_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY days.fetch_date, field_name
)
SELECT fetch_date, field_name,
       CASE WHEN old_kinds IS NULL THEN 'added'
            WHEN new_kinds IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_kinds, new_kinds
FROM compared
WHERE old_kinds IS DISTINCT FROM new_kinds
