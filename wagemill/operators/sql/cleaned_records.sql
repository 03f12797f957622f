-- One cleaned row per record of `fields`, which the enclosing query defines. An absent column is null.
SELECT
    src_row,
    fiscal_year,
    max(titled) FILTER (clean_name = 'name') AS name,
    max(titled) FILTER (clean_name = 'department') AS department,
    max(titled) FILTER (clean_name = 'job_title') AS job_title,
    max(coalesce(amount, 0)) FILTER (clean_name = 'base_pay') AS base_pay,
    max(coalesce(amount, 0)) FILTER (clean_name = 'overtime') AS overtime,
    max(coalesce(amount, 0)) FILTER (clean_name = 'sick_and_vacation_payouts')
        AS sick_and_vacation_payouts,
    max(coalesce(amount, 0)) FILTER (clean_name = 'other_cash_compensation')
        AS other_cash_compensation,
    max(coalesce(amount, 0)) FILTER (clean_name = 'total_cash_compensation')
        AS total_cash_compensation,
    max(coalesce(amount, 0)) FILTER (clean_name = 'defined_contribution_city_paid')
        AS defined_contribution_city_paid,
    max(coalesce(amount, 0)) FILTER (clean_name = 'medical_dental_vision') AS medical_dental_vision,
    max(coalesce(amount, 0)) FILTER (clean_name = 'retirement_contributions_city_paid')
        AS retirement_contributions_city_paid,
    max(coalesce(amount, 0)) FILTER (clean_name = 'long_term_disability_life_medicare')
        AS long_term_disability_life_medicare,
    max(coalesce(amount, 0)) FILTER (clean_name = 'misc_employment_related_costs')
        AS misc_employment_related_costs,
    max(trimmed) FILTER (clean_name = 'notes') AS notes,
    list(trimmed ORDER BY clean_name) FILTER (clean_name NOT IN (
        'name', 'department', 'job_title', 'base_pay', 'overtime', 'sick_and_vacation_payouts',
        'other_cash_compensation', 'total_cash_compensation', 'defined_contribution_city_paid',
        'medical_dental_vision', 'retirement_contributions_city_paid',
        'long_term_disability_life_medicare', 'misc_employment_related_costs'
    )) AS extras
FROM fields
GROUP BY src_row, fiscal_year
