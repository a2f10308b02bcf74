-- Per area code: rows, rows without a 2019 area, rows disagreeing with the area table, rows without postcode.
WITH {{registrations}}
SELECT c.council_area, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE c.council_area_2019 IS NULL) AS BIGINT) AS missing_2019,
       CAST(count(*) FILTER (WHERE c.council_area_2019 IS NOT NULL AND a.council_area_2019 IS NOT NULL
                                   AND c.council_area_2019 <> a.council_area_2019) AS BIGINT) AS disagree,
       CAST(count(*) FILTER (WHERE c.postcode IS NULL) AS BIGINT) AS missing_postcode
FROM registrations c LEFT JOIN council_areas a ON c.council_area = a.council_area
WHERE c.year_of_registration BETWEEN 2014 AND 2023 AND c.council_area IS NOT NULL
GROUP BY c.council_area
