SELECT month_start, count(*) AS row_count, count(DISTINCT municipalityno) AS municipalities,
       list_sort(list_distinct(list(month))) AS month_texts, sum(${renewable_mw}) AS renewable_mw
FROM ${dated_facts}
GROUP BY month_start
