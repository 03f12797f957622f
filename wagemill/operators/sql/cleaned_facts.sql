-- The cleaned records of `fields`, marked as `storable` and as the first (`is_fact`) of their employee and year.
WITH keyed AS (
    SELECT
        * REPLACE (
            coalesce(name, '') AS name,
            coalesce(department, '') AS department,
            coalesce(job_title, '') AS job_title
        ),
        [defined_contribution_city_paid, medical_dental_vision,
            retirement_contributions_city_paid, long_term_disability_life_medicare,
            misc_employment_related_costs] AS benefits,
        [base_pay, overtime, sick_and_vacation_payouts, other_cash_compensation,
            total_cash_compensation] || benefits AS amounts,
        coalesce(list_max(list_transform(amounts, lambda amount: abs(amount))), 0) < 10000000000 AS storable
    FROM ${cleaned_records}
)
SELECT
    *,
    coalesce(total_cash_compensation, 0) AS total_cash,
    coalesce(list_sum(benefits), 0) AS total_benefits,
    total_cash + total_benefits AS total_comp,
    src_row = min(src_row) FILTER (storable) OVER (PARTITION BY name, department, job_title, fiscal_year)
        AS is_fact
FROM keyed
