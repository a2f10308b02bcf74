-- Per area name and study year: single-age, band and group population totals and their agreement.
WITH by_age AS (
  SELECT year, hscp2019name, age, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM population_estimates WHERE year BETWEEN 2014 AND 2023 GROUP BY year, hscp2019name, age
), bands AS (
  SELECT year, hscp2019name, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM by_age GROUP BY year, hscp2019name,
    CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
         ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END
), groups AS (
  SELECT year, hscp2019name, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM by_age GROUP BY year, hscp2019name,
    CASE WHEN age = 0 THEN '0' WHEN age BETWEEN 1 AND 4 THEN '1-4'
         WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
         ELSE CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 4 AS VARCHAR) END
), t AS (
  SELECT a.year, a.hscp2019name,
         (SELECT CASE WHEN count(pop) = count(*) THEN sum(pop) END FROM by_age x WHERE x.year = a.year AND x.hscp2019name = a.hscp2019name) AS by_age,
         (SELECT CASE WHEN count(pop) = count(*) THEN sum(pop) END FROM bands x WHERE x.year = a.year AND x.hscp2019name = a.hscp2019name) AS by_band,
         (SELECT CASE WHEN count(pop) = count(*) THEN sum(pop) END FROM groups x WHERE x.year = a.year AND x.hscp2019name = a.hscp2019name) AS by_group
  FROM (SELECT DISTINCT year, hscp2019name FROM by_age) a
)
SELECT year, hscp2019name, CAST(by_age AS BIGINT) AS by_age, CAST(by_band AS BIGINT) AS by_band,
       CAST(by_group AS BIGINT) AS by_group,
       CASE WHEN by_age IS NULL OR by_band IS NULL OR by_group IS NULL THEN NULL
            ELSE by_age = by_band AND by_band = by_group END AS agree
FROM t
