SELECT unnest(fact) FROM ${typed_records}
