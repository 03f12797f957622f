WITH wide AS ${wide_rows},
limits AS (
    SELECT department, fiscal_year + 1 AS fiscal_year, round(quantile_cont(total_comp::DOUBLE, 0.99), 4) AS threshold
    FROM wide
    GROUP BY ALL
)
SELECT fact_id, name, department, fiscal_year, total_comp, threshold
FROM wide JOIN limits USING (department, fiscal_year)
WHERE total_comp > threshold
