-- Five-row rolling means, rate and Byar 95% limits per area and five-year group.
WITH {{registrations}}, annual AS (
  WITH cohort AS (
    SELECT council_area, year_of_registration AS year, age FROM registrations
    WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
  ), d AS (
    SELECT council_area, year,
           CASE WHEN age = 0 THEN '0' WHEN age BETWEEN 1 AND 4 THEN '1-4'
                WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
                ELSE CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 4 AS VARCHAR) END AS age_group,
           count(*) AS deaths
    FROM cohort GROUP BY ALL
  ), p AS (
    SELECT a.council_area, e.year, e.hscp2019name,
           CASE WHEN e.age = 0 THEN '0' WHEN e.age BETWEEN 1 AND 4 THEN '1-4'
                WHEN e.age IS NULL OR e.age < 0 THEN NULL WHEN e.age >= 90 THEN '90+'
                ELSE CAST(e.age - e.age % 5 AS VARCHAR) || '-' || CAST(e.age - e.age % 5 + 4 AS VARCHAR) END AS age_group,
           CASE WHEN count(e.pop) = count(*) THEN sum(e.pop) END AS pop
    FROM population_estimates e JOIN council_areas a ON a.hscp2019name = e.hscp2019name
    WHERE e.year BETWEEN 2014 AND 2023 GROUP BY ALL
  )
  SELECT coalesce(d.council_area, p.council_area) AS council_area, coalesce(d.year, p.year) AS year,
         coalesce(d.age_group, p.age_group) AS age_group, CAST(coalesce(d.deaths, 0) AS BIGINT) AS deaths,
         p.hscp2019name, CAST(p.pop AS BIGINT) AS pop,
         CAST(coalesce(d.deaths, 0) AS DOUBLE) / nullif(CAST(p.pop AS DOUBLE), 0) * 100000 AS deaths_rate
  FROM d FULL JOIN p ON d.council_area = p.council_area AND d.year = p.year
                    AND d.age_group IS NOT DISTINCT FROM p.age_group
), framed AS (
  SELECT *, count(*) OVER w AS n_rows, avg(deaths) OVER w AS deaths_5y,
         CASE WHEN count(pop) OVER w = 5 THEN avg(pop) OVER w END AS pop_5y
  FROM annual
  WINDOW w AS (PARTITION BY council_area, age_group ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT council_area, year, age_group, deaths, hscp2019name, pop, deaths_rate, deaths_5y, pop_5y,
       deaths_5y / nullif(pop_5y, 0) * 100000 AS deaths_5y_rate,
       CASE WHEN deaths_5y > 0 THEN deaths_5y * pow(1 - 1 / (9 * deaths_5y) - 1.96::DOUBLE / (3 * sqrt(deaths_5y)), 3)
                                    / nullif(pop_5y, 0) * 100000 END AS lowci,
       (deaths_5y + 1) * pow(1 - 1 / (9 * (deaths_5y + 1)) + 1.96::DOUBLE / (3 * sqrt(deaths_5y + 1)), 3)
         / nullif(pop_5y, 0) * 100000 AS upci
FROM framed WHERE n_rows = 5
