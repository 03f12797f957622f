SELECT round(quantile_cont(total_comp::DOUBLE, 0.99), 4) AS threshold,
    (SELECT count(*) FROM ${outliers_page}) AS rows_above
FROM ${rows_in_range}
