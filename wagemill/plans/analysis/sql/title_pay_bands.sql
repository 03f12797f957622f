SELECT job_title, fiscal_year, count(*) AS row_count, min(base_pay) AS min_pay,
    quantile_cont(base_pay::DOUBLE, 0.1) AS p10,
    quantile_cont(base_pay::DOUBLE, 0.5) AS p50,
    quantile_cont(base_pay::DOUBLE, 0.9) AS p90,
    max(base_pay) AS max_pay
FROM ${wide_rows}
WHERE base_pay > 0
GROUP BY ALL
