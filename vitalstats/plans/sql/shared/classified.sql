keyed AS (
  SELECT *,
         CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
              ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band,
         CASE WHEN age = 0 THEN '0' WHEN age BETWEEN 1 AND 4 THEN '1-4'
              WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
              ELSE CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 4 AS VARCHAR) END AS age_group,
         substr(underlying_cause_of_death, 1, 3) AS code1
  FROM cohort
), headings AS (
  SELECT CASE WHEN trim(code1) IN ('', 'NA') THEN NULL ELSE trim(code1) END AS code1,
         CASE WHEN trim(description) IN ('', 'NA') THEN NULL ELSE trim(description) END AS code_description
  FROM icd10_codes WHERE v7 = 3
), hierarchy AS (
  SELECT substr(icd_10_3_digit_code, 1, 3) AS icd3, icd_10_3_digit_code AS icd3_description,
         icd_10_family, icd_10_chapter
  FROM (SELECT DISTINCT icd_10_3_digit_code, icd_10_family, icd_10_chapter FROM icd10_hierarchy
        WHERE icd_10_3_digit_code IS NOT NULL AND icd_10_3_digit_code <> 'Total')
), rules AS (
  SELECT regex, description FROM grouping_rules WHERE regex IS NOT NULL
), codes AS (
  SELECT DISTINCT code1 FROM keyed WHERE code1 IS NOT NULL
), matches AS (
  SELECT codes.code1, rules.description AS rule_description
  FROM codes LEFT JOIN rules ON regexp_matches(codes.code1, rules.regex)
), joined AS (
  SELECT k.*, h.code_description, y.icd3_description, y.icd_10_family, y.icd_10_chapter,
         substr(k.code1, 1, 1) AS icd_1digit,
         CASE WHEN substr(k.code1, 1, 1) IN ('A', 'B') THEN 'I.  Certain infectious and parasitic diseases'
              WHEN substr(k.code1, 1, 1) = 'C' OR regexp_matches(k.code1, 'D[0-4][0-9]') THEN 'II.  Neoplasms'
              WHEN regexp_matches(k.code1, 'D[5-8][0-9]') THEN 'III. Diseases of the blood and blood-forming organs and certain disorders involving the immune mechanism'
              WHEN substr(k.code1, 1, 1) = 'E' THEN 'IV. Endocrine, nutritional and metabolic diseases'
              WHEN substr(k.code1, 1, 1) = 'F' THEN 'V. Mental and behavioural disorders'
              WHEN substr(k.code1, 1, 1) IN ('G', 'H') THEN 'VI-VIII.  Diseases of the nervous system and the sense organs'
              WHEN substr(k.code1, 1, 1) = 'I' THEN 'IX. Diseases of the circulatory system'
              WHEN substr(k.code1, 1, 1) = 'J' THEN 'X. Diseases of the respiratory system'
              WHEN substr(k.code1, 1, 1) = 'K' THEN 'XI. Diseases of the digestive system'
              WHEN substr(k.code1, 1, 1) = 'L' THEN 'XII. Diseases of the skin and subcutaneous tissue'
              WHEN substr(k.code1, 1, 1) = 'M' THEN 'XIII. Diseases of the musculoskeletal system and connective tissue'
              WHEN substr(k.code1, 1, 1) = 'N' THEN 'XIV. Diseases of the genitourinary system'
              WHEN substr(k.code1, 1, 1) = 'O' THEN 'XV. Pregnancy, childbirth and the puerperium'
              WHEN substr(k.code1, 1, 1) = 'P' THEN 'XVI. Certain conditions originating in the perinatal period'
              WHEN substr(k.code1, 1, 1) = 'Q' THEN 'XVII. Congenital malformations, deformations and chromosomal abnormalities'
              WHEN substr(k.code1, 1, 1) = 'R' THEN 'XVIII. Symptoms, signs and abnormal clinical and laboratory findings, not elsewhere classified'
              WHEN substr(k.code1, 1, 1) IN ('V', 'W', 'X', 'Y') THEN 'XX.  External causes of morbidity and mortality'
              WHEN substr(k.code1, 1, 1) = 'U' THEN 'XXII. Codes for Special Purposes'
         END AS icd_chapter,
         CASE k.underlying_cause_of_death WHEN 'Y870' THEN 'Intentional self-harm'
              WHEN 'Y871' THEN 'Assault' WHEN 'Y872' THEN 'Event of undetermined intent'
              ELSE m.rule_description END AS rule_description
  FROM keyed k
  LEFT JOIN headings h ON k.code1 IS NOT DISTINCT FROM h.code1
  LEFT JOIN hierarchy y ON k.code1 IS NOT DISTINCT FROM y.icd3
  LEFT JOIN matches m ON k.code1 = m.code1
), classified AS (
  SELECT *,
         CASE WHEN underlying_cause_of_death IS NULL THEN NULL
              WHEN icd_1digit = 'C' THEN 'Malignant neoplasms'
              WHEN rule_description IS NOT NULL THEN rule_description
              ELSE 'Other in ' || coalesce(icd_chapter, 'NA') END AS nrs_sum_list
  FROM joined
)
