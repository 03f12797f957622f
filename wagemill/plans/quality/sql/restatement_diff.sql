WITH stored AS (
    SELECT * FROM compensation UNPIVOT INCLUDE NULLS (
        stored_amount FOR amount_name IN (COLUMNS(* EXCLUDE (id, employee_id, fiscal_year)))
    )
), incoming AS (
    SELECT * FROM ${load_validate_rows} UNPIVOT INCLUDE NULLS (
        incoming_amount FOR amount_name IN (COLUMNS(* EXCLUDE (src_row, verdict, fiscal_year)))
    )
)
SELECT id AS fact_id, amount_name, src_row, stored_amount, incoming_amount,
    (coalesce(incoming_amount, 0) - coalesce(stored_amount, 0))::DECIMAL(17, 2) AS difference
FROM ${first_rows}
JOIN ${stored_employees} USING (name, department, job_title)
JOIN incoming USING (src_row, fiscal_year)
JOIN stored USING (employee_id, fiscal_year, amount_name)
WHERE stored_amount IS DISTINCT FROM incoming_amount
