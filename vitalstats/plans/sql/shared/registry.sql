{{registrations}}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upi_number ORDER BY loaded_at DESC) AS rn FROM registrations)
  WHERE rn = 1
), bare AS (
  SELECT upi_number, year_of_registration, date_of_registration, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age, sex,
         upper(regexp_replace(underlying_cause_of_death, '[\s.]', '', 'g')) AS cause,
         upper(regexp_replace(postcode, '\s', '', 'g')) AS postcode,
         regexp_replace(council_area, '\s', '', 'g') AS area, council_area_2019
  FROM latest
), registry AS (
  SELECT upi_number, year_of_registration, date_of_registration, age,
         CASE WHEN regexp_full_match(cause, '[A-Z][0-9][0-9][0-9]?') THEN cause END AS underlying_cause_of_death,
         CASE WHEN length(postcode) > 3 THEN left(postcode, length(postcode) - 3) || ' ' || right(postcode, 3)
              ELSE postcode END AS postcode,
         coalesce((SELECT min(a.council_area) FROM council_areas a
                   WHERE a.council_area = CASE WHEN length(area) = 1 AND area BETWEEN '0' AND '9' THEN '0' || area ELSE area END),
                  (SELECT min(a.council_area) FROM council_areas a WHERE a.council_area_2019 = bare.council_area_2019)) AS council_area,
         sex
  FROM bare
)
