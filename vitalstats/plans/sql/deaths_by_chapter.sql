-- Yearly classified deaths per area, ten-year band and computed chapter.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}
SELECT council_area, year, age_band, icd_chapter, CAST(count(*) AS BIGINT) AS deaths
FROM classified GROUP BY council_area, year, age_band, icd_chapter
