SELECT fact_id, name, department, job_title, fiscal_year, total_comp,
    round(quantile_cont(total_comp::DOUBLE, 0.99) OVER (PARTITION BY fiscal_year, department), 4) AS threshold
FROM ${rows_in_range}
QUALIFY total_comp > threshold
