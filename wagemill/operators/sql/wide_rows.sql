-- Every fact that reaches an employee, a department and a title, with null amounts as 0.
WITH facts AS (SELECT coalesce(COLUMNS(*), 0) FROM compensation)
SELECT
    facts.* RENAME (id AS fact_id),
    employees.name,
    departments.name AS department,
    job_titles.title AS job_title,
    sick_and_vacation_payouts AS sick_vacation,
    other_cash_compensation AS other_cash,
    total_cash_compensation AS total_cash,
    list_sum([
        defined_contribution_plan_contributions, medical_dental_vision,
        retirement_contributions_normal_cost, long_term_disability_life_medicare,
        misc_employment_related_costs
    ])::DECIMAL(17, 2) AS total_benefits,
    (total_cash + total_benefits)::DECIMAL(17, 2) AS total_comp
FROM facts, employees, departments, job_titles
WHERE employee_id = employees.id AND department_id = departments.id AND job_title_id = job_titles.id
