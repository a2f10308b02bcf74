-- Population per study year, area name and five-year group with infants apart.
WITH by_age AS (
  SELECT year, hscp2019name, age,
         CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM population_estimates WHERE year BETWEEN 2014 AND 2023
  GROUP BY year, hscp2019name, age
)
SELECT year, hscp2019name,
       CASE WHEN age = 0 THEN '0' WHEN age BETWEEN 1 AND 4 THEN '1-4'
            WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
            ELSE CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 4 AS VARCHAR) END AS age_group,
       CAST(CASE WHEN count(pop) = count(*) THEN sum(pop) END AS BIGINT) AS pop
FROM by_age GROUP BY ALL
