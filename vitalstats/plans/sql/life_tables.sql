-- Abridged life tables of 2019-2023 per area and sex; groups are numbered from 0 (infants) to 19 (90 and over).
WITH {{registrations}}, d AS (
  SELECT council_area, sex, CASE WHEN age = 0 THEN 0 ELSE least(age // 5, 18) + 1 END AS g, count(*) AS deaths
  FROM registrations WHERE year_of_registration BETWEEN 2019 AND 2023 AND age >= 0 GROUP BY ALL
), p AS (
  SELECT a.council_area, e.sex, CASE WHEN e.age = 0 THEN 0 ELSE least(e.age // 5, 18) + 1 END AS g,
         CASE WHEN count(e.pop) = count(*) THEN CAST(sum(e.pop) AS BIGINT) END AS pop
  FROM population_estimates e JOIN council_areas a USING (hscp2019name)
  WHERE e.year BETWEEN 2019 AND 2023 AND e.age >= 0 GROUP BY ALL
), cells AS (
  SELECT a.council_area, s.sex, CAST(i.g AS INT) AS g, coalesce(d.deaths, 0) AS deaths, p.pop, coalesce(d.deaths, 0) / nullif(p.pop, 0) AS mx,
         CASE i.g WHEN 0 THEN 1 WHEN 1 THEN 4 ELSE 5 END AS n, CASE i.g WHEN 0 THEN 0.1::DOUBLE ELSE 0.5::DOUBLE END AS a
  FROM council_areas a, (VALUES ('1'), ('2')) s(sex), range(20) i(g)
  LEFT JOIN d ON d.council_area = a.council_area AND d.sex = s.sex AND d.g = i.g
  LEFT JOIN p ON p.council_area = a.council_area AND p.sex = s.sex AND p.g = i.g
), chances AS (
  SELECT *, CASE WHEN count(CASE WHEN g < 19 OR mx > 0 THEN mx END) OVER (PARTITION BY council_area, sex) < 20 THEN NULL
                 WHEN g = 19 THEN 1 ELSE least(1, n * mx / (1 + n * (1 - a) * mx)) END AS qx
  FROM cells
), survivors AS (
  SELECT *, CASE WHEN qx IS NOT NULL THEN 100000 * coalesce(product(1 - qx) OVER (
              PARTITION BY council_area, sex ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) END AS lx
  FROM chances
), lived AS (
  SELECT *, CASE WHEN g = 19 THEN lx / nullif(mx, 0) ELSE n * (lx * (1 - qx) + a * lx * qx) END AS years FROM survivors
)
SELECT council_area, sex, CASE g WHEN 0 THEN '0' WHEN 1 THEN '1-4' WHEN 19 THEN '90+' ELSE (5 * g - 5) || '-' || (5 * g - 1) END AS age_group,
       deaths, pop, mx, CAST(qx AS DOUBLE) AS qx, lx,
       sum(years) OVER (PARTITION BY council_area, sex ORDER BY g ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / nullif(lx, 0) AS ex
FROM lived
