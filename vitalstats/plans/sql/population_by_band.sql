-- Population per study year, area name and ten-year band.
WITH by_age AS (
  SELECT year, hscp2019name, age,
         CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM population_estimates WHERE year BETWEEN 2014 AND 2023
  GROUP BY year, hscp2019name, age
)
SELECT year, hscp2019name,
       CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
            ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band,
       CAST(CASE WHEN count(pop) = count(*) THEN sum(pop) END AS BIGINT) AS pop
FROM by_age GROUP BY ALL
