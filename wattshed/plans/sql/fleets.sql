-- One row per code, month and capacity, with the greatest capacity and the greatest unit count.
SELECT municipalityno, month_start, capacity_name, max(mw) AS reported_mw, max(units) AS unit_count
FROM (
    SELECT municipalityno, month_start,
           unnest(['capacityge100mw', 'capacitylt100mw', 'offshorewindcapacity',
                   'onshorewindcapacity', 'solarpowercapacity']) AS capacity_name,
           unnest([capacityge100mw, capacitylt100mw, offshorewindcapacity,
                   onshorewindcapacity, solarpowercapacity]) AS mw,
           unnest([numbergenerationunitsge100mw, numbergenerationunitslt100mw,
                   numberoffshorewindgenerators, numberonshorewindgenerators,
                   numbersolarpanels]) AS units
    FROM ${keyed_facts}
)
GROUP BY ALL
