SELECT * FROM ${dated_facts} WHERE municipalityno IS NOT NULL AND month_date IS NOT NULL
