WITH staff AS (FROM employees UNION ALL FROM staged_employees),
facts AS (FROM compensation UNION ALL FROM staged_compensation),
required (table_name, column_names, bad_rows) AS (
    SELECT 'departments', 'id', count(*) - count(id) FROM departments
    UNION ALL SELECT 'departments', 'name', count(*) - count(name) FROM departments
    UNION ALL SELECT 'job_titles', 'id', count(*) - count(id) FROM job_titles
    UNION ALL SELECT 'job_titles', 'title', count(*) - count(title) FROM job_titles
    UNION ALL SELECT 'fiscal_years', 'year', count(*) - count(year) FROM fiscal_years
    UNION ALL SELECT 'employees', 'id', count(*) - count(id) FROM staff
    UNION ALL SELECT 'employees', 'name', count(*) - count(name) FROM staff
    UNION ALL SELECT 'employees', 'department_id', count(*) - count(department_id) FROM staff
    UNION ALL SELECT 'employees', 'job_title_id', count(*) - count(job_title_id) FROM staff
    UNION ALL SELECT 'compensation', 'id', count(*) - count(id) FROM facts
    UNION ALL SELECT 'compensation', 'employee_id', count(*) - count(employee_id) FROM facts
    UNION ALL SELECT 'compensation', 'fiscal_year', count(*) - count(fiscal_year) FROM facts
), keys (table_name, rule_kind, column_names, holders) AS (
    SELECT 'departments', 'primary_key', 'id', map_values(histogram(id)) FROM departments
    UNION ALL SELECT 'job_titles', 'primary_key', 'id', map_values(histogram(id)) FROM job_titles
    UNION ALL SELECT 'fiscal_years', 'primary_key', 'year', map_values(histogram(year)) FROM fiscal_years
    UNION ALL SELECT 'employees', 'primary_key', 'id', map_values(histogram(id)) FROM staff
    UNION ALL SELECT 'compensation', 'primary_key', 'id', map_values(histogram(id)) FROM facts
    UNION ALL SELECT 'departments', 'unique', 'name', map_values(histogram(name)) FROM departments
    UNION ALL SELECT 'job_titles', 'unique', 'title', map_values(histogram(title)) FROM job_titles
    UNION ALL SELECT 'compensation', 'unique', 'employee_id,fiscal_year',
        map_values(histogram(employee_id || '/' || fiscal_year)) FROM facts
), shared AS (
    SELECT * REPLACE (list_filter(holders, lambda held: held > 1) AS holders) FROM keys
)
SELECT table_name, 'not_null' AS rule_kind, column_names, bad_rows, 0::BIGINT AS bad_keys FROM required
UNION ALL
SELECT table_name, rule_kind, column_names, coalesce(list_sum(holders), 0)::BIGINT, coalesce(len(holders), 0)
FROM shared
