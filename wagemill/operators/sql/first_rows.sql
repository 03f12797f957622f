-- The first loadable row of each employee and year.
SELECT *
FROM ${loadable_rows}
QUALIFY row_number() OVER (PARTITION BY name, department, job_title, fiscal_year ORDER BY src_row) = 1
