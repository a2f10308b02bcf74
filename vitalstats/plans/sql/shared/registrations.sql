registrations AS (
  SELECT UPI_NUMBER AS upi_number, YEAR_OF_REGISTRATION AS year_of_registration,
         DATE_OF_REGISTRATION AS date_of_registration, AGE AS age,
         UNDERLYING_CAUSE_OF_DEATH AS underlying_cause_of_death, POSTCODE AS postcode,
         COUNCIL_AREA AS council_area, COUNCIL_AREA_2019 AS council_area_2019, SEX AS sex,
         LOADED_AT AS loaded_at
  FROM death_records
)
