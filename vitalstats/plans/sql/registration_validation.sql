-- One row per registration row and reason it cannot be placed as given.
WITH {{registrations}}, reasons AS (
  SELECT r.upi_number, r.loaded_at, r.year_of_registration,
         list_filter([CASE WHEN r.age IS NULL OR r.age < 0 THEN 'age_missing' END,
                      CASE WHEN r.underlying_cause_of_death IS NULL THEN 'cause_missing' END,
                      CASE WHEN r.underlying_cause_of_death IS NOT NULL
                            AND NOT regexp_full_match(r.underlying_cause_of_death, '[A-Z][0-9]{2}[0-9]?')
                           THEN 'cause_malformed' END,
                      CASE WHEN a.council_area IS NULL THEN 'area_unknown' END], lambda x: x IS NOT NULL) AS rs
  FROM registrations r LEFT JOIN council_areas a ON r.council_area = a.council_area
)
SELECT upi_number, loaded_at, year_of_registration, unnest(rs) AS reason FROM reasons
