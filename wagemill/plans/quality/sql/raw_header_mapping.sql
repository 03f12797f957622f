WITH filled AS (SELECT fiscal_year, column_no, count(*) AS fields FROM ${line_fields} WHERE NOT missing GROUP BY ALL)
SELECT fiscal_year, column_no::INT AS column_no, source_header, snake_name, clean_name,
    clean_name NOT IN (
        'name', 'department', 'job_title', 'fiscal_year', 'base_pay', 'overtime',
        'sick_and_vacation_payouts', 'other_cash_compensation', 'total_cash_compensation',
        'defined_contribution_city_paid', 'medical_dental_vision',
        'retirement_contributions_city_paid', 'long_term_disability_life_medicare',
        'misc_employment_related_costs'
    ) AS is_extra,
    coalesce(fields, 0) AS filled_count
FROM ${file_columns} LEFT JOIN filled USING (fiscal_year, column_no)
