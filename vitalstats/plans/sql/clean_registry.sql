-- One current row per person, with repaired codes and whether it can be analysed.
WITH {{registry}}
SELECT *, underlying_cause_of_death IS NOT NULL AND council_area IS NOT NULL AND age IS NOT NULL AS usable FROM registry
