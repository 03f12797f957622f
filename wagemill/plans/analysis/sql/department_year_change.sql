WITH yearly AS (SELECT fiscal_year, department, sum(total_comp) AS total_comp FROM ${wide_rows} GROUP BY ALL)
SELECT
    later.*,
    earlier.total_comp AS prior_comp,
    CASE WHEN prior_comp > 0 THEN 100 * (later.total_comp - prior_comp)::DOUBLE / prior_comp END AS change_pct,
    100 * later.total_comp::DOUBLE / nullif(sum(later.total_comp) OVER same_year, 0) AS share_pct,
    rank() OVER (same_year ORDER BY later.total_comp DESC) AS spend_rank
FROM yearly later
LEFT JOIN yearly earlier ON earlier.department = later.department AND earlier.fiscal_year = later.fiscal_year - 1
WINDOW same_year AS (PARTITION BY later.fiscal_year)
