WITH RECURSIVE names AS (
    SELECT DISTINCT municipality_code AS code,
           nullif(lower(trim(municipality_name_danish, ' ')), '') AS name
    FROM mapping_editions
    WHERE municipality_code IS NOT NULL
), reachable(code, reached) AS (
    SELECT code, code FROM names
    UNION
    SELECT reachable.code, other.code
    FROM reachable
    JOIN names AS own ON own.code = reachable.reached
    JOIN names AS other ON other.name = own.name
), fact_rows AS (
    SELECT municipalityno AS reached, count(*) AS n FROM capacity_per_municipality GROUP BY ALL
)
SELECT code AS municipality_code, min(reached) AS lineage_code, count(*) AS lineage_size,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS lineage_fact_rows
FROM reachable LEFT JOIN fact_rows USING (reached)
GROUP BY code
