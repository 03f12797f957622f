WITH RECURSIVE spans AS (
    SELECT e.*, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
    FROM employees e JOIN compensation c ON c.employee_id = e.id
    WHERE name <> ''
    GROUP BY ALL
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM spans a JOIN spans b USING (name)
    WHERE (a.department_id = b.department_id OR a.job_title_id = b.job_title_id)
        AND (a.first_year - b.last_year IN (0, 1) OR b.first_year - a.last_year IN (0, 1))
), reach AS (
    SELECT id AS employee_id, id AS reached FROM employees
    UNION
    SELECT employee_id, other FROM reach JOIN links ON one = reached
)
SELECT employee_id, min(reached) AS career_id, count(*) AS career_size FROM reach GROUP BY employee_id
