-- Yearly classified deaths per area, ten-year band and first-letter category.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}, lettered AS (
  SELECT c.*, CASE WHEN c.icd_1digit = 'U' THEN 'COVID-19 confirmed/suspected' ELSE l.condition_catergory END AS condition_category
  FROM classified c LEFT JOIN first_letter_categories l ON c.icd_1digit IS NOT DISTINCT FROM l.diag_1_letter
)
SELECT council_area, year, age_band, condition_category, CAST(count(*) AS BIGINT) AS deaths
FROM lettered GROUP BY council_area, year, age_band, condition_category
