-- Codes matched by two or more rule rows, with the cohort deaths carrying them and the extra rows.
WITH {{registrations}}, codes AS (
  SELECT DISTINCT substr(underlying_cause_of_death, 1, 3) AS code1 FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND underlying_cause_of_death IS NOT NULL
), rules AS (SELECT regex, description FROM grouping_rules WHERE regex IS NOT NULL),
multi AS (
  SELECT codes.code1, count(*) AS rules,
         array_to_string(list_sort(list(rules.description)), '; ') AS descriptions
  FROM codes JOIN rules ON regexp_matches(codes.code1, rules.regex)
  GROUP BY codes.code1 HAVING count(*) >= 2
), cohort AS (
  SELECT underlying_cause_of_death FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
)
SELECT o.code1, CAST(o.rules AS BIGINT) AS rules, o.descriptions,
       CAST((SELECT count(*) FROM cohort c WHERE starts_with(c.underlying_cause_of_death, o.code1)) AS BIGINT) AS deaths,
       CAST((SELECT count(*) FROM cohort c WHERE starts_with(c.underlying_cause_of_death, o.code1)) * (o.rules - 1) AS BIGINT) AS extra_rows
FROM multi o
