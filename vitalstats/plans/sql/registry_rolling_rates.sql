-- Five-row rolling rates and Byar 95% limits per band for the whole registry, areas pooled.
WITH {{registrations}}, cohort AS (
  SELECT year_of_registration AS year, age FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), d AS (
  SELECT year, CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band, count(*) AS deaths FROM cohort GROUP BY ALL
), p AS (
  SELECT year, CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+' ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM population_estimates WHERE year BETWEEN 2014 AND 2023 GROUP BY ALL
), cells AS (
  SELECT coalesce(d.year, p.year) AS year, coalesce(d.age_band, p.age_band) AS age_band,
         CAST(coalesce(d.deaths, 0) AS BIGINT) AS deaths, CAST(p.pop AS BIGINT) AS pop
  FROM d FULL JOIN p ON d.year = p.year AND d.age_band IS NOT DISTINCT FROM p.age_band
), framed AS (
  SELECT *, count(*) OVER w AS n_rows, avg(deaths) OVER w AS deaths_5y,
         CASE WHEN count(pop) OVER w = 5 THEN avg(pop) OVER w END AS pop_5y
  FROM cells
  WINDOW w AS (PARTITION BY age_band ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT year, age_band, deaths, pop, deaths_5y, pop_5y,
       deaths_5y / nullif(pop_5y, 0) * 100000 AS deaths_5y_rate,
       CASE WHEN deaths_5y > 0 THEN deaths_5y * pow(1 - 1 / (9 * deaths_5y) - 1.96::DOUBLE / (3 * sqrt(deaths_5y)), 3)
                                    / nullif(pop_5y, 0) * 100000 END AS lowci,
       (deaths_5y + 1) * pow(1 - 1 / (9 * (deaths_5y + 1)) + 1.96::DOUBLE / (3 * sqrt(deaths_5y + 1)), 3)
         / nullif(pop_5y, 0) * 100000 AS upci
FROM framed WHERE n_rows = 5
