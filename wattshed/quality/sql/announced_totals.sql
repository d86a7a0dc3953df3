-- The greatest whole `total` on the first usable attempts at each fetch's pages.
SELECT fetch_id, max(try_cast(answer ->> 'total' AS BIGINT)) AS announced_total
FROM ${first_usable_attempts}
WHERE json_type(answer, '$.total') IN ('BIGINT', 'UBIGINT')
GROUP BY fetch_id
