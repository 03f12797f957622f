SELECT fact_id, name, department, job_title, fiscal_year, total_comp,
    rank() OVER (PARTITION BY fiscal_year, department ORDER BY total_comp DESC) AS pay_rank
FROM ${wide_rows}
QUALIFY pay_rank <= 10
