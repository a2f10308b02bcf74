-- Distinct three-character codes of 2014-2023 against every grouping rule, unanchored regex.
WITH {{registrations}}, codes AS (
  SELECT DISTINCT substr(underlying_cause_of_death, 1, 3) AS code1 FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND underlying_cause_of_death IS NOT NULL
), rules AS (SELECT regex, description FROM grouping_rules WHERE regex IS NOT NULL)
SELECT codes.code1, rules.regex, rules.description AS rule_description
FROM codes LEFT JOIN rules ON regexp_matches(codes.code1, rules.regex)
