WITH shown AS (SELECT fact_id, name, department, job_title, fiscal_year, total_comp FROM ${rows_in_range}),
by_year AS (FROM shown WHERE fiscal_year = 2023),
by_department AS (FROM shown WHERE department IN ('Police', 'Fire', 'Library')),
by_range AS (FROM shown WHERE total_comp BETWEEN 100000 AND 200000)
SELECT 'by_year' AS selection_name, * FROM by_year
UNION ALL SELECT 'by_department', * FROM by_department
UNION ALL SELECT 'by_range', * FROM by_range
UNION ALL SELECT 'combined', * FROM (FROM by_year INTERSECT FROM by_department INTERSECT FROM by_range)
