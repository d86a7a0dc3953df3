SELECT fetch_id, unnest(range(announced_total)) AS position FROM ${announced_totals}
EXCEPT
SELECT fetch_id, unnest(range(page_offset, page_offset + record_count))
FROM ${first_usable_attempts}
