CASE WHEN ${total_mw} > 0 THEN round(${renewable_mw} * 100 / ${total_mw}, 2) ELSE 0 END
