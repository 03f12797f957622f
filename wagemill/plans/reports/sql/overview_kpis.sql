WITH shown AS ${rows_in_range},
highest AS (SELECT department, sum(total_comp) AS spend FROM shown GROUP BY ALL ORDER BY spend DESC, department LIMIT 1)
SELECT
    count(*) AS row_count,
    sum(total_comp) AS total_comp,
    avg(total_comp) AS avg_comp,
    (SELECT department FROM highest) AS top_department,
    100 * (SELECT spend FROM highest)::DOUBLE / nullif(sum(total_comp), 0)::DOUBLE AS top_share_pct,
    printf('$%.2f Billion', sum(total_comp) / 1e9) AS total_text,
    printf('$%.1fK', avg_comp / 1e3) AS avg_text,
    printf('%.1f%%', 100 * (SELECT spend FROM highest)::DOUBLE / nullif(sum(total_comp), 0)::DOUBLE) AS share_text
FROM shown
