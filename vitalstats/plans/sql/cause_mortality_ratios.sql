-- Observed deaths per area and chapter against those predicted by the rates of all areas by sex and age.
WITH {{registry}}, people AS (
  SELECT a.council_area, e.sex, least(CASE WHEN e.age = 0 THEN -1 ELSE e.age // 5 END, 18) AS g, sum(e.pop) AS pop
  FROM population_estimates e JOIN council_areas a USING (hscp2019name)
  WHERE e.year BETWEEN 2019 AND 2023 AND e.sex IN ('1', '2') AND e.age >= 0 GROUP BY ALL HAVING count(e.pop) = count(*) AND sum(e.pop) > 0
), codes AS (
  SELECT *, substr(underlying_cause_of_death, 1, 3) AS code1, least(CASE WHEN age = 0 THEN -1 ELSE age // 5 END, 18) AS g
  FROM registry WHERE year_of_registration BETWEEN 2019 AND 2023 AND age IS NOT NULL
), deaths AS (
  SELECT council_area, sex, g,
         {{chapter}} AS icd_chapter
  FROM codes JOIN people USING (council_area, sex, g)
), rates AS (
  SELECT sex, g, icd_chapter, count(*) / everyone AS rate
  FROM deaths JOIN (SELECT sex, g, sum(pop) AS everyone FROM people GROUP BY ALL) USING (sex, g)
  WHERE icd_chapter IS NOT NULL GROUP BY sex, g, icd_chapter, everyone
), found AS (
  SELECT a.council_area, c.icd_chapter,
         CAST((SELECT count(*) FROM deaths d WHERE d.council_area = a.council_area AND d.icd_chapter = c.icd_chapter) AS DOUBLE) AS o,
         coalesce((SELECT sum(p.pop * r.rate) FROM people p JOIN rates r USING (sex, g)
                   WHERE p.council_area = a.council_area AND r.icd_chapter = c.icd_chapter), 0) AS e
  FROM council_areas a, (SELECT DISTINCT icd_chapter FROM rates) c
), limits AS (
  SELECT *, CASE WHEN o > 0 THEN o * (1 - 1 / (9 * o) - 1.96 / (3 * sqrt(o))) ** 3 / nullif(e, 0) END AS lowci,
         (o + 1) * (1 - 1 / (9 * (o + 1)) + 1.96 / (3 * sqrt(o + 1))) ** 3 / nullif(e, 0) AS upci
  FROM found
)
SELECT council_area, icd_chapter, CAST(o AS BIGINT) AS observed, e AS expected, o / nullif(e, 0) AS ratio, lowci, upci,
       CASE WHEN lowci > 1 THEN 'high' WHEN upci < 1 THEN 'low' END AS outlier
FROM limits
