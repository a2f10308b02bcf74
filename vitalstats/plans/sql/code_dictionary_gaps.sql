-- Codes of the cohort with no dictionary heading, with the deaths and areas carrying them.
WITH {{registrations}}, cohort AS (
  SELECT substr(underlying_cause_of_death, 1, 3) AS code1, council_area FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), headings AS (
  SELECT CASE WHEN trim(code1) IN ('', 'NA') THEN NULL ELSE trim(code1) END AS code1
  FROM icd10_codes WHERE v7 = 3
)
SELECT code1, CAST(count(*) AS BIGINT) AS deaths, CAST(count(DISTINCT council_area) AS BIGINT) AS areas
FROM cohort
WHERE code1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM headings h WHERE h.code1 = cohort.code1)
GROUP BY code1
