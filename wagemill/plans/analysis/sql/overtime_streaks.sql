WITH heavy AS (
    SELECT *, lag(fiscal_year) OVER (PARTITION BY employee_id ORDER BY fiscal_year) AS heavy_before
    FROM compensation
    WHERE base_pay > 0 AND 4 * overtime >= base_pay
), dated AS (
    SELECT *, max(fiscal_year) FILTER (heavy_before IS DISTINCT FROM fiscal_year - 1)
        OVER (PARTITION BY employee_id ORDER BY fiscal_year) AS first_year
    FROM heavy
)
SELECT employee_id, first_year, max(fiscal_year) AS last_year, count(*)::INT AS year_count,
    sum(base_pay) AS base_pay, sum(overtime) AS overtime
FROM dated
GROUP BY ALL
HAVING count(*) >= 2
