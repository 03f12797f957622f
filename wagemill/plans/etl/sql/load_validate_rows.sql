SELECT
    src_row,
    checked.verdict,
    loadable.fiscal_year,
    loadable.amounts[1]::DECIMAL(12, 2) AS base_pay,
    loadable.amounts[2]::DECIMAL(12, 2) AS overtime,
    loadable.amounts[3]::DECIMAL(12, 2) AS sick_and_vacation_payouts,
    loadable.amounts[4]::DECIMAL(12, 2) AS other_cash_compensation,
    loadable.amounts[5]::DECIMAL(12, 2) AS total_cash_compensation,
    loadable.amounts[6]::DECIMAL(12, 2) AS defined_contribution_plan_contributions,
    loadable.amounts[7]::DECIMAL(12, 2) AS medical_dental_vision,
    loadable.amounts[8]::DECIMAL(12, 2) AS retirement_contributions_normal_cost,
    loadable.amounts[9]::DECIMAL(12, 2) AS long_term_disability_life_medicare,
    loadable.amounts[10]::DECIMAL(12, 2) AS misc_employment_related_costs
FROM ${checked_rows} checked
LEFT JOIN ${loadable_rows} loadable USING (src_row)
