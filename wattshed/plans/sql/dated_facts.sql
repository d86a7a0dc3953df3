SELECT *, CAST(date_trunc('month', month_date) AS DATE) AS month_start
FROM (SELECT *, ${month_date} AS month_date FROM capacity_per_municipality)
