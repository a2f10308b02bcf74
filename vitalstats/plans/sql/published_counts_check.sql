-- Published counts of 2014-2023 beside counts computed from the registrations of the area's code.
WITH {{registrations}}, kept AS (
  SELECT * FROM published_death_counts WHERE area IN (SELECT hscp2019name FROM council_areas)
), long AS (
  SELECT area, year, age_group, CAST(deaths AS BIGINT) AS deaths FROM kept UNPIVOT INCLUDE NULLS (deaths FOR col IN (
    all_ages, age_0, age_1_4, age_5_9, age_10_14, age_15_19, age_20_24, age_25_29,
                   age_30_34, age_35_39, age_40_44, age_45_49, age_50_54, age_55_59, age_60_64,
                   age_65_69, age_70_74, age_75_79, age_80_84, age_85_89, age_90_plus))
  AS u
  JOIN (VALUES ('all_ages', 'all_ages'), ('age_0', '0'), ('age_1_4', '1-4'), ('age_5_9', '5-9'),
               ('age_10_14', '10-14'), ('age_15_19', '15-19'), ('age_20_24', '20-24'),
               ('age_25_29', '25-29'), ('age_30_34', '30-34'), ('age_35_39', '35-39'),
               ('age_40_44', '40-44'), ('age_45_49', '45-49'), ('age_50_54', '50-54'),
               ('age_55_59', '55-59'), ('age_60_64', '60-64'), ('age_65_69', '65-69'),
               ('age_70_74', '70-74'), ('age_75_79', '75-79'), ('age_80_84', '80-84'),
               ('age_85_89', '85-89'), ('age_90_plus', '90+')) AS labels(col, age_group)
    USING (col)
), cohort AS (
  SELECT a.hscp2019name AS area, r.year_of_registration AS year,
         CASE WHEN r.age = 0 THEN '0' WHEN r.age BETWEEN 1 AND 4 THEN '1-4'
              WHEN r.age IS NULL OR r.age < 0 THEN NULL WHEN r.age >= 90 THEN '90+'
              ELSE CAST(r.age - r.age % 5 AS VARCHAR) || '-' || CAST(r.age - r.age % 5 + 4 AS VARCHAR) END AS age_group
  FROM registrations r JOIN council_areas a ON r.council_area = a.council_area
  WHERE r.year_of_registration BETWEEN 2014 AND 2023
), computed AS (
  SELECT area, year, age_group, count(*) AS n FROM cohort WHERE age_group IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT area, year, 'all_ages', count(*) FROM cohort GROUP BY ALL
)
SELECT l.area, l.year, l.age_group, l.deaths AS published, CAST(coalesce(c.n, 0) AS BIGINT) AS computed,
       CAST(coalesce(c.n, 0) - l.deaths AS BIGINT) AS difference
FROM long l LEFT JOIN computed c ON l.area = c.area AND l.year = c.year AND l.age_group = c.age_group
WHERE l.year BETWEEN 2014 AND 2023
