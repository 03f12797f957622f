WITH fields AS ${raw_pay_fields}
SELECT name, department, job_title, fiscal_year, src_row, total_cash::DECIMAL(12, 2) AS total_cash,
    total_benefits::DECIMAL(17, 2) AS total_benefits, total_comp::DECIMAL(17, 2) AS total_comp
FROM ${cleaned_facts}
WHERE is_fact
