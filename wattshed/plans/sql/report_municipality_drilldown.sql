SELECT municipalityno, month_start, municipality_name, region_name, thermal AS thermal_mw,
       offshorewindcapacity AS offshore_mw, onshorewindcapacity AS onshore_mw,
       solarpowercapacity AS solar_mw, share AS renewable_percentage,
       round(sum(renewable) OVER area * 100 / nullif(sum(total) OVER area, 0), 2)
           AS region_percentage
FROM ${observations}
WINDOW area AS (PARTITION BY month_start, region_name)
