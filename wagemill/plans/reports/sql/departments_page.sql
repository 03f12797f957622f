SELECT
    department,
    count(*) AS employee_count,
    avg(total_comp) AS avg_comp,
    sum(total_comp) AS total_comp,
    rank() OVER (ORDER BY sum(total_comp) DESC) AS spend_rank,
    format('${:,}', round_even(avg(total_comp), 0)::BIGINT) AS avg_text,
    format('${:,}', round_even(sum(total_comp), 0)::BIGINT) AS total_text
FROM ${rows_in_range}
GROUP BY department
