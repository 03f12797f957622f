SELECT fiscal_year, department, component, sum(paid) AS amount, count(*) FILTER (paid > 0) AS paid_rows,
    100 * sum(paid)::DOUBLE / nullif(sum(total_comp), 0) AS share_pct
FROM ${wide_rows} UNPIVOT (paid FOR component IN (
    base_pay, overtime, sick_and_vacation_payouts, other_cash_compensation,
    defined_contribution_plan_contributions, medical_dental_vision,
    retirement_contributions_normal_cost, long_term_disability_life_medicare,
    misc_employment_related_costs
))
GROUP BY ALL
