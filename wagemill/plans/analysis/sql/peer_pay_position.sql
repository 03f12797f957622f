SELECT fact_id, job_title, fiscal_year, total_comp,
    count(*) OVER peers AS peer_count,
    percent_rank() OVER (peers ORDER BY total_comp) AS percentile_rank,
    median(total_comp::DOUBLE) OVER peers AS peer_median,
    CASE WHEN peer_median > 0 THEN total_comp / peer_median END AS median_ratio
FROM ${wide_rows}
WINDOW peers AS (PARTITION BY job_title, fiscal_year)
