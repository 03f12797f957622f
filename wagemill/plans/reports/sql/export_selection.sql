SELECT name, department, job_title, fiscal_year,
    base_pay, overtime, sick_vacation, other_cash, total_cash, total_benefits, total_comp
FROM ${default_view}
