SELECT e.name, d.name AS department, t.title AS job_title, min(e.id) AS employee_id
FROM employees e
JOIN departments d ON d.id = e.department_id
JOIN job_titles t ON t.id = e.job_title_id
GROUP BY ALL
