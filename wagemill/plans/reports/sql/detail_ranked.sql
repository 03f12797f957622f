SELECT fact_id, rank() OVER (ORDER BY total_comp DESC) AS pay_rank, name, department, job_title, total_comp,
    format('${:,}', round_even(base_pay, 0)::BIGINT) AS base_pay_text,
    format('${:,}', round_even(overtime, 0)::BIGINT) AS overtime_text,
    format('${:,}', round_even(total_comp, 0)::BIGINT) AS total_text
FROM ${rows_in_range}
