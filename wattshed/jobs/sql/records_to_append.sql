-- The records after the cursor whose code and date the fact table lacks.
SELECT *
FROM ${typed_records} AS landed
WHERE month_date > ${capacity_cursor}
  AND NOT EXISTS (
      SELECT 1 FROM ${dated_facts} AS held
      WHERE held.month_date = landed.month_date
        AND held.municipalityno IS NOT DISTINCT FROM landed.municipalityno
  )
