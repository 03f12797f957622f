SELECT fiscal_year::VARCHAR AS fiscal_year, department, avg(total_comp) AS avg_comp
FROM ${wide_rows}
GROUP BY ALL
