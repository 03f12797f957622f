SELECT 'stored' AS origin, fact_id AS origin_id, employee_id AS stored_employee_id,
    name, department, job_title, fiscal_year, total_comp
FROM ${wide_rows}
UNION ALL
SELECT 'added', src_row, employee_id, name, department, job_title, fiscal_year, total_comp::DECIMAL(17, 2)
FROM ${first_rows}
LEFT JOIN ${stored_employees} USING (name, department, job_title)
ANTI JOIN compensation USING (employee_id, fiscal_year)
