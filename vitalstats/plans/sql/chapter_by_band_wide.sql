-- Period deaths per area and icd_chapter, one column per ten-year band (NA for unknown age).
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}
, period_rows AS (
  SELECT council_area, '2019-2023' AS period, age_band, icd_chapter, CAST(count(*) AS BIGINT) AS deaths
  FROM classified WHERE year BETWEEN 2019 AND 2023 GROUP BY council_area, age_band, icd_chapter
)
SELECT council_area, period, icd_chapter,
       max(deaths) FILTER (WHERE age_band = '0-9') AS "0-9",
       max(deaths) FILTER (WHERE age_band = '10-19') AS "10-19",
       max(deaths) FILTER (WHERE age_band = '20-29') AS "20-29",
       max(deaths) FILTER (WHERE age_band = '30-39') AS "30-39",
       max(deaths) FILTER (WHERE age_band = '40-49') AS "40-49",
       max(deaths) FILTER (WHERE age_band = '50-59') AS "50-59",
       max(deaths) FILTER (WHERE age_band = '60-69') AS "60-69",
       max(deaths) FILTER (WHERE age_band = '70-79') AS "70-79",
       max(deaths) FILTER (WHERE age_band = '80-89') AS "80-89",
       max(deaths) FILTER (WHERE age_band = '90+') AS "90+",
       max(deaths) FILTER (WHERE age_band IS NULL) AS "NA"
FROM period_rows GROUP BY council_area, period, icd_chapter
