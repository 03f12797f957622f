WITH wide AS (SELECT *, min(fiscal_year) OVER (PARTITION BY employee_id) AS cohort_year FROM ${wide_rows})
SELECT department, cohort_year, years.fiscal_year,
    count(DISTINCT employee_id) AS cohort_size,
    count(DISTINCT employee_id) FILTER (wide.fiscal_year = years.fiscal_year) AS retained,
    100 * retained / cohort_size AS retained_pct
FROM wide
JOIN (SELECT DISTINCT fiscal_year FROM wide) years ON years.fiscal_year >= cohort_year
GROUP BY department, cohort_year, years.fiscal_year
