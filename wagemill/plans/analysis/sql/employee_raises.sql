WITH pay AS (
    SELECT employee_id, fiscal_year, coalesce(base_pay, 0) AS base_pay, coalesce(list_sum([
        total_cash_compensation, defined_contribution_plan_contributions, medical_dental_vision,
        retirement_contributions_normal_cost, long_term_disability_life_medicare,
        misc_employment_related_costs
    ]), 0) AS comp
    FROM compensation
    QUALIFY row_number() OVER (PARTITION BY employee_id, fiscal_year ORDER BY id) = 1
)
SELECT later.employee_id, later.fiscal_year, later.base_pay, earlier.base_pay AS prior_base_pay,
    CASE WHEN prior_base_pay > 0 THEN 100 * (later.base_pay - prior_base_pay)::DOUBLE / prior_base_pay END AS raise_pct,
    (later.comp - earlier.comp)::DECIMAL(17, 2) AS comp_change
FROM pay later
JOIN pay earlier ON earlier.employee_id = later.employee_id AND earlier.fiscal_year = later.fiscal_year - 1
