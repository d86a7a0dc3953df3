-- A seed file does not tell empty text from null.
SELECT nullif(COLUMNS(*), '') FROM municipality_region_mapping
