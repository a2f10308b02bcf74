-- Classified deaths over 2019-2023 per area, ten-year band and code family.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}
SELECT council_area, '2019-2023' AS period, age_band, icd_10_family, CAST(count(*) AS BIGINT) AS deaths
FROM classified WHERE year BETWEEN 2019 AND 2023 GROUP BY council_area, age_band, icd_10_family
