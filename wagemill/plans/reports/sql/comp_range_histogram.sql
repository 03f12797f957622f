WITH banded AS (
    SELECT fiscal_year, total_comp, CASE
        WHEN total_comp < 0 THEN -1
        WHEN total_comp = 500000 THEN 49
        WHEN total_comp > 500000 THEN 50
        ELSE floor(total_comp)::BIGINT // 10000
    END AS band
    FROM ${wide_rows}
), bands AS (
    SELECT fiscal_year, unnest(range(-1, 51)) AS band FROM banded GROUP BY fiscal_year
)
SELECT fiscal_year, band::INT AS band, count(total_comp) AS row_count, coalesce(sum(total_comp), 0) AS total_comp,
    100 * sum(row_count) OVER (PARTITION BY fiscal_year ORDER BY band)
        / sum(row_count) OVER (PARTITION BY fiscal_year) AS cumulative_pct
FROM bands LEFT JOIN banded USING (fiscal_year, band)
GROUP BY fiscal_year, band
