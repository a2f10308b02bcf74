CASE WHEN substr(code1, 1, 1) IN ('A', 'B') THEN 'I.  Certain infectious and parasitic diseases'
            WHEN substr(code1, 1, 1) = 'C' OR regexp_matches(code1, 'D[0-4][0-9]') THEN 'II.  Neoplasms'
            WHEN regexp_matches(code1, 'D[5-8][0-9]') THEN 'III. Diseases of the blood and blood-forming organs and certain disorders involving the immune mechanism'
            WHEN substr(code1, 1, 1) = 'E' THEN 'IV. Endocrine, nutritional and metabolic diseases'
            WHEN substr(code1, 1, 1) = 'F' THEN 'V. Mental and behavioural disorders'
            WHEN substr(code1, 1, 1) IN ('G', 'H') THEN 'VI-VIII.  Diseases of the nervous system and the sense organs'
            WHEN substr(code1, 1, 1) = 'I' THEN 'IX. Diseases of the circulatory system'
            WHEN substr(code1, 1, 1) = 'J' THEN 'X. Diseases of the respiratory system'
            WHEN substr(code1, 1, 1) = 'K' THEN 'XI. Diseases of the digestive system'
            WHEN substr(code1, 1, 1) = 'L' THEN 'XII. Diseases of the skin and subcutaneous tissue'
            WHEN substr(code1, 1, 1) = 'M' THEN 'XIII. Diseases of the musculoskeletal system and connective tissue'
            WHEN substr(code1, 1, 1) = 'N' THEN 'XIV. Diseases of the genitourinary system'
            WHEN substr(code1, 1, 1) = 'O' THEN 'XV. Pregnancy, childbirth and the puerperium'
            WHEN substr(code1, 1, 1) = 'P' THEN 'XVI. Certain conditions originating in the perinatal period'
            WHEN substr(code1, 1, 1) = 'Q' THEN 'XVII. Congenital malformations, deformations and chromosomal abnormalities'
            WHEN substr(code1, 1, 1) = 'R' THEN 'XVIII. Symptoms, signs and abnormal clinical and laboratory findings, not elsewhere classified'
            WHEN substr(code1, 1, 1) IN ('V', 'W', 'X', 'Y') THEN 'XX.  External causes of morbidity and mortality'
            WHEN substr(code1, 1, 1) = 'U' THEN 'XXII. Codes for Special Purposes'
       END
