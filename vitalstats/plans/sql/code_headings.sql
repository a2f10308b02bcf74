-- Three-character headings of the code dictionary, text read as from CSV (trimmed, '' and NA null).
SELECT CASE WHEN trim(code1) IN ('', 'NA') THEN NULL ELSE trim(code1) END AS code1,
       CASE WHEN trim(description) IN ('', 'NA') THEN NULL ELSE trim(description) END AS description
FROM icd10_codes WHERE v7 = 3
