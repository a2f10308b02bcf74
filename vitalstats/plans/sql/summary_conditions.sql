-- Summary-list rows with a code range that are not chapter rows.
WITH rows AS (SELECT icd10_summary_list, cause_of_death FROM summary_list WHERE icd10_summary_list IS NOT NULL),
chapters AS (SELECT * FROM rows WHERE contains(cause_of_death, '.'))
SELECT r.icd10_summary_list, r.cause_of_death FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM chapters c
                  WHERE c.icd10_summary_list IS NOT DISTINCT FROM r.icd10_summary_list
                    AND c.cause_of_death IS NOT DISTINCT FROM r.cause_of_death)
