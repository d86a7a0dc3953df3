SELECT unnest(fact) FROM ${typed_records} WHERE month_date > ${capacity_cursor}
