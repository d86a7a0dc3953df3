SELECT month_start, count(*) AS municipalities, sum(thermal) AS thermal_mw,
       sum(offshorewindcapacity) AS offshore_mw, sum(onshorewindcapacity) AS onshore_mw,
       sum(solarpowercapacity) AS solar_mw, ${summed_renewable_percentage} AS renewable_percentage
FROM ${observations}
GROUP BY month_start
