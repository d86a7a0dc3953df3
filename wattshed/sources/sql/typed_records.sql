-- Every record as a `fact` struct of the twelve columns, beside its origin and key.
WITH parsed AS (
    SELECT *,
           record ->> 'Month' AS month,
           record ->> 'MunicipalityNo' AS municipalityno,
           [${lenient_number} FOR text IN json_extract_string(record, ${numeric_fields})] AS mw
    FROM ${json_records}
), counted AS (
    SELECT *, [coalesce(try_cast(trunc(n) AS BIGINT), 0) FOR n IN mw] AS units FROM parsed
)
SELECT response_id, fetch_id, fetched_at, page_offset, position,
       month, municipalityno, ${month_date} AS month_date,
       struct_pack(
           month, municipalityno,
           capacityge100mw := mw[1], capacitylt100mw := mw[2], offshorewindcapacity := mw[3],
           onshorewindcapacity := mw[4], solarpowercapacity := mw[5],
           numbergenerationunitsge100mw := units[6], numbergenerationunitslt100mw := units[7],
           numberoffshorewindgenerators := units[8], numberonshorewindgenerators := units[9],
           numbersolarpanels := units[10]
       ) AS fact
FROM counted
