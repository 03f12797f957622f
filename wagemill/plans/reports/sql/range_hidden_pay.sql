SELECT
    fiscal_year,
    department,
    count(*) FILTER (total_comp < 0) AS rows_below,
    count(*) FILTER (total_comp BETWEEN 0 AND 500000) AS rows_shown,
    count(*) FILTER (total_comp > 500000) AS rows_above,
    coalesce(sum(total_comp) FILTER (total_comp < 0), 0) AS comp_below,
    coalesce(sum(total_comp) FILTER (total_comp BETWEEN 0 AND 500000), 0) AS comp_shown,
    coalesce(sum(total_comp) FILTER (total_comp > 500000), 0) AS comp_above
FROM ${wide_rows}
GROUP BY ALL
