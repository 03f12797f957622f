SELECT
    src_row AS fact_id,
    min(src_row) OVER (PARTITION BY name, department, job_title) AS employee_id,
    name,
    department,
    job_title,
    typed.* EXCLUDE (src_row, verdict)
FROM ${first_rows}
JOIN ${load_validate_rows} typed USING (src_row)
