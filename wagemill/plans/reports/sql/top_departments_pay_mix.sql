SELECT department, (row_number() OVER (ORDER BY sum(base_pay) DESC, department))::INT AS place,
    sum(base_pay) AS base_pay, sum(total_benefits) AS total_benefits, sum(overtime) AS overtime
FROM ${rows_in_range}
GROUP BY department
QUALIFY place <= 5
