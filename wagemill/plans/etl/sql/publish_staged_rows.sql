WITH offered_employees AS (
    SELECT *, CASE
        WHEN id IS NULL OR name IS NULL OR department_id IS NULL OR job_title_id IS NULL THEN 'null_value'
        WHEN id IN (SELECT id FROM employees) OR count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id'
        WHEN department_id NOT IN (SELECT id FROM departments) THEN 'orphan'
        WHEN job_title_id NOT IN (SELECT id FROM job_titles) THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM staged_employees GROUP BY ALL)
), offered_facts AS (
    SELECT *, CASE
        WHEN id IS NULL OR employee_id IS NULL OR fiscal_year IS NULL THEN 'null_value'
        WHEN id IN (SELECT id FROM compensation) OR count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id'
        WHEN count(*) OVER (PARTITION BY employee_id, fiscal_year) > 1 OR EXISTS (
            SELECT 1 FROM compensation c WHERE c.employee_id = s.employee_id AND c.fiscal_year = s.fiscal_year
        ) THEN 'duplicate_key'
        WHEN fiscal_year NOT IN (SELECT year FROM fiscal_years) OR employee_id NOT IN (
            SELECT id FROM employees UNION SELECT id FROM offered_employees WHERE outcome = 'accepted'
        ) THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM (SELECT *, count(*) AS copies FROM staged_compensation GROUP BY ALL) s
)
SELECT 'employees' AS table_name, id AS staged_id, copies, outcome FROM offered_employees
UNION ALL
SELECT 'compensation', id, copies, outcome FROM offered_facts
