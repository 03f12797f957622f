SELECT r.src_row, min(d.id) AS department_id, min(t.id) AS job_title_id, min(e.id) AS employee_id
FROM ${checked_rows} r
LEFT JOIN departments d ON d.name = r.department
LEFT JOIN job_titles t ON t.title = r.job_title
LEFT JOIN employees e ON e.name = r.name AND e.department_id = d.id AND e.job_title_id = t.id
GROUP BY r.src_row
