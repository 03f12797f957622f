SELECT fact_id, name, department, job_title, base_pay, overtime, total_comp,
    round(quantile_cont(total_comp::DOUBLE, 0.99) OVER (), 4) AS threshold,
    rank() OVER (ORDER BY total_comp DESC) AS pay_rank,
    format('${:,}', round_even(total_comp, 0)::BIGINT) AS total_text
FROM ${rows_in_range}
QUALIFY total_comp > threshold
