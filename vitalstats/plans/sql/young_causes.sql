-- Table D: deaths at ages 0-19 over 2019-2023 per area, band and code, hierarchy joined after counting.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}, counted AS (
  SELECT council_area, age_band, code1, code_description, count(*) AS deaths
  FROM classified WHERE year BETWEEN 2019 AND 2023 AND age_band IN ('0-9', '10-19')
  GROUP BY council_area, age_band, code1, code_description
)
SELECT c.council_area, '2019-2023' AS period, c.age_band, c.code1, c.code_description,
       CAST(c.deaths AS BIGINT) AS deaths, y.icd3_description, y.icd_10_family, y.icd_10_chapter
FROM counted c LEFT JOIN hierarchy y ON c.code1 IS NOT DISTINCT FROM y.icd3
