-- Every study registration with age labels, code lookups, chapter, rule and summary label;
-- a registration appears once per hierarchy match times rule match.
WITH {{registrations}}, cohort AS (
  SELECT upi_number, year_of_registration AS year, date_of_registration, age,
         underlying_cause_of_death, postcode, council_area, council_area_2019, sex
  FROM registrations
  WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
), {{classified}}
SELECT upi_number, year, date_of_registration, age, underlying_cause_of_death, postcode,
       council_area, council_area_2019, sex, age_band, age_group, code1, code_description,
       icd3_description, icd_10_family, icd_10_chapter, icd_1digit, icd_chapter,
       rule_description, nrs_sum_list
FROM classified
