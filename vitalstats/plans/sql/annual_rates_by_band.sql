-- Deaths, population and crude rate per area, study year and ten-year band (full outer join).
WITH {{registrations}}, cohort AS (
  SELECT council_area, year_of_registration AS year, age FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), d AS (
  SELECT council_area, year,
         CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
              ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band,
         count(*) AS deaths
  FROM cohort GROUP BY ALL
), p AS (
  SELECT a.council_area, e.year, e.hscp2019name,
         CASE WHEN e.age IS NULL OR e.age < 0 THEN NULL WHEN e.age >= 90 THEN '90+'
              ELSE CAST(e.age - e.age % 10 AS VARCHAR) || '-' || CAST(e.age - e.age % 10 + 9 AS VARCHAR) END AS age_band,
         CASE WHEN count(e.pop) = count(*) THEN sum(e.pop) END AS pop
  FROM population_estimates e JOIN council_areas a ON a.hscp2019name = e.hscp2019name
  WHERE e.year BETWEEN 2014 AND 2023 GROUP BY ALL
)
SELECT coalesce(d.council_area, p.council_area) AS council_area, coalesce(d.year, p.year) AS year,
       coalesce(d.age_band, p.age_band) AS age_band, CAST(coalesce(d.deaths, 0) AS BIGINT) AS deaths,
       p.hscp2019name, CAST(p.pop AS BIGINT) AS pop,
       CAST(coalesce(d.deaths, 0) AS DOUBLE) / nullif(CAST(p.pop AS DOUBLE), 0) * 100000 AS deaths_rate
FROM d FULL JOIN p ON d.council_area = p.council_area AND d.year = p.year
                  AND d.age_band IS NOT DISTINCT FROM p.age_band
