SELECT fiscal_year, department, count(*) AS row_count,
    sum(total_comp) AS total_comp, avg(total_comp) AS avg_comp, max(total_comp) AS max_comp
FROM ${wide_rows}
GROUP BY ALL
