"""Ready-to-run jobs: each takes a session and the folder holding the input tables and returns
the result DataFrame (lazy, except where a job's purpose is to write a table first).

Input tables, one parquet file each in the folder: ``death_records``, ``population_estimates``,
``council_areas``, ``icd10_codes``, ``icd10_hierarchy``, ``grouping_rules``, ``summary_list``,
``first_letter_categories`` and ``published_death_counts``.
"""
