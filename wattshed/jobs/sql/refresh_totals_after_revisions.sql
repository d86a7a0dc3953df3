WITH facts AS ${merge_late_rows}
SELECT *,
       (SELECT count(revision_id) FROM facts WHERE facts.municipalityno = totals.municipalityno)
           AS revised_keys
FROM ${municipality_totals} AS totals
