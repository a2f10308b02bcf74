-- Person-years per area name and ten-year band over 2019-2023 (a sum over the years).
WITH banded AS (
  SELECT year, hscp2019name,
         CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
              ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band,
         pop
  FROM population_estimates WHERE year BETWEEN 2019 AND 2023
)
SELECT hscp2019name, age_band,
       CAST(CASE WHEN count(pop) = count(*) THEN sum(pop) END AS BIGINT) AS pop,
       '2019-2023' AS period
FROM banded GROUP BY hscp2019name, age_band
