-- Per area and year: cohort rows, band and group death totals, classified rows and the copies.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}
, sizes AS (
  SELECT council_area, year, count(*) AS cohort_rows, count(*) AS band_deaths, count(*) AS group_deaths
  FROM keyed GROUP BY council_area, year
), cls AS (
  SELECT council_area, year, count(*) AS classified_rows FROM classified GROUP BY council_area, year
)
SELECT s.council_area, s.year, CAST(s.cohort_rows AS BIGINT) AS cohort_rows,
       CAST(s.band_deaths AS BIGINT) AS band_deaths, CAST(s.group_deaths AS BIGINT) AS group_deaths,
       CAST(c.classified_rows AS BIGINT) AS classified_rows,
       CAST(c.classified_rows - s.cohort_rows AS BIGINT) AS extra_rows
FROM sizes s LEFT JOIN cls c ON s.council_area = c.council_area AND s.year = c.year
