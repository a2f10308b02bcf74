-- Table B: per area and year, deaths and population of each group under 25 side by side.
WITH annual AS (
  WITH registrations AS (
    SELECT UPI_NUMBER AS upi_number, YEAR_OF_REGISTRATION AS year_of_registration,
           DATE_OF_REGISTRATION AS date_of_registration, AGE AS age,
           UNDERLYING_CAUSE_OF_DEATH AS underlying_cause_of_death, POSTCODE AS postcode,
           COUNCIL_AREA AS council_area, COUNCIL_AREA_2019 AS council_area_2019, SEX AS sex,
           LOADED_AT AS loaded_at
    FROM death_records
  ), cohort AS (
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
)
SELECT council_area, year,
       max(deaths) FILTER (WHERE age_group = '0') AS deaths_0, max(pop) FILTER (WHERE age_group = '0') AS pop_0,
       max(deaths) FILTER (WHERE age_group = '1-4') AS "deaths_1-4", max(pop) FILTER (WHERE age_group = '1-4') AS "pop_1-4",
       max(deaths) FILTER (WHERE age_group = '5-9') AS "deaths_5-9", max(pop) FILTER (WHERE age_group = '5-9') AS "pop_5-9",
       max(deaths) FILTER (WHERE age_group = '10-14') AS "deaths_10-14", max(pop) FILTER (WHERE age_group = '10-14') AS "pop_10-14",
       max(deaths) FILTER (WHERE age_group = '15-19') AS "deaths_15-19", max(pop) FILTER (WHERE age_group = '15-19') AS "pop_15-19",
       max(deaths) FILTER (WHERE age_group = '20-24') AS "deaths_20-24", max(pop) FILTER (WHERE age_group = '20-24') AS "pop_20-24"
FROM annual WHERE age_group IN ('0', '1-4', '5-9', '10-14', '15-19', '20-24')
GROUP BY council_area, year
