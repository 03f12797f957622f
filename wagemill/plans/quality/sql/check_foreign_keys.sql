WITH pointers (rule_name, target, is_orphan) AS (
    SELECT 'employee_department', department_id, department_id NOT IN (SELECT id FROM departments)
    FROM staged_employees
    UNION ALL
    SELECT 'employee_job_title', job_title_id, job_title_id NOT IN (SELECT id FROM job_titles)
    FROM staged_employees
    UNION ALL
    SELECT 'fact_employee', employee_id,
        employee_id NOT IN (SELECT id FROM employees UNION SELECT id FROM staged_employees WHERE id IS NOT NULL)
    FROM staged_compensation
    UNION ALL
    SELECT 'fact_year', fiscal_year, fiscal_year NOT IN (SELECT year FROM fiscal_years)
    FROM staged_compensation
    UNION ALL
    SELECT unnest(['employee_department', 'employee_job_title', 'fact_employee', 'fact_year']), NULL, NULL
)
SELECT rule_name, count(target) AS checked_rows, count(target) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT target) FILTER (is_orphan) AS orphan_values, min(target) FILTER (is_orphan) AS lowest_orphan
FROM pointers
GROUP BY rule_name
