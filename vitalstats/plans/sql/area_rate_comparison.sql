-- Each area's all-ages crude rate against the registry-wide rate of the same year.
WITH {{registrations}}, d AS (
  SELECT council_area, year_of_registration AS year, count(*) AS deaths FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL GROUP BY ALL
), p AS (
  SELECT a.council_area, e.year, CASE WHEN count(e.pop) = count(*) THEN sum(e.pop) END AS pop
  FROM population_estimates e JOIN council_areas a ON a.hscp2019name = e.hscp2019name
  WHERE e.year BETWEEN 2014 AND 2023 GROUP BY ALL
), area AS (
  SELECT coalesce(d.council_area, p.council_area) AS council_area, coalesce(d.year, p.year) AS year,
         CAST(coalesce(d.deaths, 0) AS DOUBLE) / nullif(CAST(p.pop AS DOUBLE), 0) * 100000 AS area_rate
  FROM d FULL JOIN p ON d.council_area = p.council_area AND d.year = p.year
), rd AS (
  SELECT year_of_registration AS year, count(*) AS deaths FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL GROUP BY ALL
), rp AS (
  SELECT year, CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
  FROM population_estimates WHERE year BETWEEN 2014 AND 2023 GROUP BY year
), registry AS (
  SELECT coalesce(rd.year, rp.year) AS year,
         CAST(coalesce(rd.deaths, 0) AS DOUBLE) / nullif(CAST(rp.pop AS DOUBLE), 0) * 100000 AS registry_rate
  FROM rd FULL JOIN rp ON rd.year = rp.year
)
SELECT area.council_area, area.year, area.area_rate, registry.registry_rate,
       area.area_rate / nullif(registry.registry_rate, 0) AS rate_ratio
FROM area LEFT JOIN registry ON area.year = registry.year
