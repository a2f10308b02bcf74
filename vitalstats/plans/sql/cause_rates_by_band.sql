-- Cause-specific crude rates over 2019-2023 per area, band and summary label, over person-years.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}, period AS (
  SELECT council_area, age_band, nrs_sum_list, count(*) AS deaths
  FROM classified WHERE year BETWEEN 2019 AND 2023 GROUP BY council_area, age_band, nrs_sum_list
), person_years AS (
  SELECT hscp2019name, age_band, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM (SELECT hscp2019name, pop,
               CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
                    ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band
        FROM population_estimates WHERE year BETWEEN 2019 AND 2023)
  GROUP BY hscp2019name, age_band
)
SELECT p.council_area, '2019-2023' AS period, p.age_band, p.nrs_sum_list, CAST(p.deaths AS BIGINT) AS deaths,
       CAST(y.pop AS BIGINT) AS pop,
       CAST(p.deaths AS DOUBLE) / nullif(CAST(y.pop AS DOUBLE), 0) * 100000 AS deaths_rate
FROM period p
LEFT JOIN council_areas a ON p.council_area = a.council_area
LEFT JOIN person_years y ON y.hscp2019name = a.hscp2019name AND y.age_band = p.age_band
