-- Every top-level field of every record, with the type of its value; null for JSON's null.
SELECT fetch_id, fetched_at, field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT')
                 AND try_cast(field.value AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type = 'OBJECT' THEN 'struct'
            WHEN field.type != 'NULL' THEN lower(field.type) END AS value_type
FROM ${json_records} AS records, json_each(records.record) AS field
