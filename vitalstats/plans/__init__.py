"""The analysis as DataFrame -> DataFrame plans.

Parameters that a single-area analysis would fix (area, study years, period, bands, rules) are
arguments, and every group, join, window and pivot key carries the area, so one job covers every
area of a registry.
"""

#: Study years of the analysis, inclusive.
STUDY_YEARS = (2014, 2023)
#: The five-year period of the period tables, inclusive.
PERIOD_YEARS = (2019, 2023)
#: First registration year of the extract.
EXTRACT_FROM_YEAR = 2014
