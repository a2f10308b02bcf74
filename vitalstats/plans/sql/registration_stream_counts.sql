-- Registration counts per area, registration year and ten-year band over every row.
WITH {{registrations}}
SELECT council_area, year_of_registration AS year,
       CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 90 THEN '90+'
            ELSE CAST(age - age % 10 AS VARCHAR) || '-' || CAST(age - age % 10 + 9 AS VARCHAR) END AS age_band,
       CAST(count(*) AS BIGINT) AS deaths
FROM registrations GROUP BY ALL
