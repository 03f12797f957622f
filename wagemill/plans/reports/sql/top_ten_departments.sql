SELECT department, (row_number() OVER (ORDER BY sum(total_comp) DESC, department))::INT AS place,
    sum(total_comp) AS total_comp
FROM ${rows_in_range}
GROUP BY department
QUALIFY place <= 10
ORDER BY place DESC
