SELECT id AS fact_id, employee_id, fiscal_year,
    total_cash_compensation::DECIMAL(17, 2) AS reported_cash,
    (base_pay + overtime + sick_and_vacation_payouts + other_cash_compensation)::DECIMAL(17, 2) AS computed_cash,
    (reported_cash - computed_cash)::DECIMAL(17, 2) AS difference
FROM (SELECT coalesce(COLUMNS(*), 0) FROM compensation)
WHERE difference <> 0
