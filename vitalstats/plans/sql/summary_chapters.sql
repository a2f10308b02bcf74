-- Chapter rows of the summary list: a full stop anywhere in the label.
SELECT icd10_summary_list, cause_of_death FROM summary_list
WHERE icd10_summary_list IS NOT NULL AND contains(cause_of_death, '.')
