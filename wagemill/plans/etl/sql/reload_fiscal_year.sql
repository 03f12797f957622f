SELECT fiscal_year, department, count(*) AS fact_count, sum(total_comp) AS total_comp
FROM (
    SELECT fiscal_year, department, total_comp FROM ${wide_rows} WHERE fiscal_year <> 2024
    UNION ALL
    SELECT fiscal_year, department, total_comp FROM ${first_rows} WHERE fiscal_year = 2024
)
GROUP BY ALL
