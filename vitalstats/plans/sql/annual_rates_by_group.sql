-- Deaths, population and crude rate per area, study year and five-year group (full outer join).
WITH {{annual_groups}}
SELECT * FROM annual
