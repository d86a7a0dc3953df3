round(sum(${renewable_mw}) * 100 / nullif(sum(${total_mw}), 0), 2)
