-- Persons per area, year and chapter by the latest version loaded before each 1 April.
WITH {{registrations}}, reports AS (
  SELECT make_date(y, 4, 1) AS report_date FROM range(2015, 2025) t(y)
), latest AS (
  SELECT report_date, arg_max(struct_pack(y := year_of_registration, area := council_area, area_2019 := council_area_2019,
                                          cause := upper(regexp_replace(underlying_cause_of_death, '[\s.]', '', 'g'))), loaded_at) AS v
  FROM reports JOIN registrations ON loaded_at < report_date GROUP BY report_date, upi_number
), rows AS (
  SELECT report_date, v.y AS year, regexp_replace(v.area, '\s', '', 'g') AS area, v.area_2019 AS area_2019,
         CASE WHEN regexp_full_match(v.cause, '[A-Z][0-9][0-9][0-9]?') THEN left(v.cause, 3) END AS code1
  FROM latest WHERE v.y >= 2014 AND v.y < year(report_date)
)
SELECT report_date, coalesce(a.council_area, b.council_area) AS council_area, rows.year,
       {{chapter}} AS icd_chapter, count(*) AS deaths
FROM rows LEFT JOIN council_areas a ON a.council_area = CASE WHEN regexp_full_match(area, '[0-9]') THEN '0' || area ELSE area END
LEFT JOIN council_areas b ON b.council_area_2019 = rows.area_2019
GROUP BY ALL
