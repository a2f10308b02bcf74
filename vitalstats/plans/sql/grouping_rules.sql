-- Grouping rules that carry a pattern.
SELECT regex, description FROM grouping_rules WHERE regex IS NOT NULL
