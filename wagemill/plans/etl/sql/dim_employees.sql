SELECT
    min(src_row) AS employee_id,
    min(min(src_row)) OVER (PARTITION BY department) AS department_id,
    min(min(src_row)) OVER (PARTITION BY job_title) AS job_title_id,
    name,
    department,
    job_title,
    min(src_row) AS first_src_row,
    count(*) AS row_count,
    count(DISTINCT fiscal_year) AS year_count
FROM ${loadable_rows}
GROUP BY name, department, job_title
