WITH records AS (
    SELECT fiscal_year, resource_id, unnest(range(1, records_read + 1)) AS record_no
    FROM ${feed_scan_status}
    WHERE status = 'complete'
), fields AS (
    SELECT *, dense_rank() OVER (ORDER BY fiscal_year, resource_id, record_no) AS src_row
    FROM records LEFT JOIN ${scanned_fields} USING (fiscal_year, resource_id, record_no), ${field_readings}
)
SELECT
    name,
    department,
    job_title,
    fiscal_year,
    coalesce(base_pay, 0)::DECIMAL(12, 2) AS base_pay,
    coalesce(overtime, 0)::DECIMAL(12, 2) AS overtime,
    coalesce(sick_and_vacation_payouts, 0)::DECIMAL(12, 2) AS sick_vacation,
    coalesce(other_cash_compensation, 0)::DECIMAL(12, 2) AS other_cash,
    total_cash::DECIMAL(12, 2) AS total_cash,
    total_benefits::DECIMAL(17, 2) AS total_benefits,
    total_comp::DECIMAL(17, 2) AS total_comp
FROM ${cleaned_facts}
WHERE is_fact
