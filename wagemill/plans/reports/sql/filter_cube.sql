SELECT
    coalesce(fiscal_year::VARCHAR, 'All Years') AS year_choice,
    grouping(shown.department) = 1 AS all_departments,
    coalesce(shown.department, '') AS department,
    count(*) AS row_count,
    count(DISTINCT employee_id) AS employee_count,
    sum(total_comp) AS total_comp,
    avg(total_comp) AS avg_comp
FROM ${rows_in_range} shown
GROUP BY CUBE (fiscal_year, shown.department)
HAVING count(*) > 0
