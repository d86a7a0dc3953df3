WITH facts AS ${recreate_typed_table}
SELECT * FROM ${municipality_totals}
