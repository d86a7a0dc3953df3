WITH enriched AS ${enriched_capacity}
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS published FROM ${rule_failures}
