SELECT month_date, * EXCLUDE (month_date, received_at) FROM ${winning_revisions}
