-- Summary-list rows that carry a code range.
SELECT icd10_summary_list, cause_of_death FROM summary_list WHERE icd10_summary_list IS NOT NULL
