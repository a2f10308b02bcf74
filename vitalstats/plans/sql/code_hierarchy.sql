-- Code hierarchy without totals, blank rows and repeats; the code is cut from the heading after.
SELECT substr(icd_10_3_digit_code, 1, 3) AS icd3, icd_10_3_digit_code AS icd3_description,
       icd_10_family, icd_10_chapter
FROM (SELECT DISTINCT icd_10_3_digit_code, icd_10_family, icd_10_chapter FROM icd10_hierarchy
      WHERE icd_10_3_digit_code IS NOT NULL AND icd_10_3_digit_code <> 'Total')
