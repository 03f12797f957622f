WITH placed AS (
    SELECT *, row_number() OVER (peers ORDER BY total_comp DESC) AS place, count(*) OVER peers AS n
    FROM ${wide_rows}
    WHERE total_comp > 0
    WINDOW peers AS (PARTITION BY fiscal_year, department)
)
SELECT fiscal_year, department, n AS row_count,
    sum((n + 1 - 2 * place) * total_comp)::DOUBLE / n / sum(total_comp) AS gini,
    100 * (sum(total_comp) FILTER (place <= ceil(n / 10)))::DOUBLE / sum(total_comp) AS top_tenth_pct
FROM placed
GROUP BY fiscal_year, department, n
