PIVOT (
    SELECT src_row, fiscal_year, clean_name, CASE WHEN NOT missing THEN field END AS field FROM ${line_fields}
)
ON clean_name IN (
    'name', 'department', 'job_title', 'base_pay', 'overtime', 'sick_and_vacation_payouts',
    'other_cash_compensation', 'total_cash_compensation', 'defined_contribution_city_paid',
    'medical_dental_vision', 'retirement_contributions_city_paid',
    'long_term_disability_life_medicare', 'misc_employment_related_costs', 'notes'
)
USING max(field)
