"""Mortality analytics on Spark.

Death registrations, population estimates and ICD-10 lookups go in; death counts, crude rates,
five-year rolling rates with confidence limits, cause-of-death groupings and report tables come
out, for one council area or for every area of a registry in one job.

Layout:

- ``functions``: Column -> Column helpers (age labels, rates, code labels, header names).
- ``operators``: DataFrame -> DataFrame building blocks (size-checked broadcast joins, the
  regex rule join, rolling frames, pivots).
- ``sources``: reading and writing tables, snapshots, CSV dictionaries and spreadsheet workbooks.
- ``plans``: the analysis itself, composed from the above.
- ``streaming``: running registration counts from a feed of registration files.
- ``jobs``: one function per published table or check, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
