WITH yearly AS (SELECT fiscal_year, department, sum(total_comp)::DOUBLE AS spend FROM ${wide_rows} GROUP BY ALL)
SELECT
    department,
    count(*)::INT AS year_count,
    CASE WHEN count(*) > 1 THEN regr_slope(spend, fiscal_year) ELSE 0 END AS yearly_change,
    max(max(fiscal_year)) OVER () + 1 AS forecast_year,
    avg(spend) + yearly_change * (forecast_year - avg(fiscal_year)) AS forecast_comp
FROM yearly
GROUP BY department
