-- The all-history totals of the relation `facts`.
SELECT municipalityno, max(month) AS latest_month,
       sum(${renewable_mw}) AS total_renewable_mw,
       sum(${thermal_mw}) AS total_thermal_mw,
       round(sum(${renewable_mw})
             / nullif(sum(${renewable_mw} + capacityge100mw + capacitylt100mw), 0) * 100, 2)
           AS renewable_percentage
FROM facts
GROUP BY municipalityno
