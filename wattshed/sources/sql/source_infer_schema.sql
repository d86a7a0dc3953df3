SELECT fetch_id, field_name,
       CASE WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
            WHEN bool_and(value_type IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value_type) AS non_null_values
FROM ${field_types}
GROUP BY fetch_id, field_name
