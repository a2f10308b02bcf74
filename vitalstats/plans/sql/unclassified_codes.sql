-- Causes (exact text) of the cohort whose code has no chapter or no hierarchy row, with deaths.
WITH {{registrations}}, causes AS (
  SELECT underlying_cause_of_death, substr(underlying_cause_of_death, 1, 3) AS code1, count(*) AS deaths
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
    AND underlying_cause_of_death IS NOT NULL
  GROUP BY underlying_cause_of_death
), listed AS (
  SELECT DISTINCT substr(icd_10_3_digit_code, 1, 3) AS icd3 FROM icd10_hierarchy
  WHERE icd_10_3_digit_code IS NOT NULL AND icd_10_3_digit_code <> 'Total'
), flagged AS (
  SELECT c.*, (       {{chapter}}) IS NULL AS no_chapter,
         c.code1 NOT IN (SELECT icd3 FROM listed) AS no_hierarchy
  FROM causes c
)
SELECT underlying_cause_of_death, code1, CAST(deaths AS BIGINT) AS deaths, no_chapter, no_hierarchy
FROM flagged WHERE no_chapter OR no_hierarchy
