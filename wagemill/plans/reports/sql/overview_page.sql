WITH shown AS ${default_view},
totals AS (
    SELECT department, sum(total_comp) AS total,
        sum(base_pay) AS base_pay, sum(total_benefits) AS total_benefits, sum(overtime) AS overtime
    FROM shown
    GROUP BY department
), figures (panel, measure, department, fiscal_year, figure) AS (
    SELECT 'kpi', 'count', '', 0, count(*)::DOUBLE FROM shown
    UNION ALL SELECT 'kpi', 'total', '', 0, sum(total_comp) FROM shown
    UNION ALL SELECT 'kpi', 'mean', '', 0, avg(total_comp) FROM shown
    UNION ALL (
        SELECT 'kpi', 'top_share', department, 0, 100 * total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE
        FROM totals ORDER BY total DESC, department LIMIT 1
    )
    UNION ALL SELECT 'trend', 'total', department, fiscal_year, total_comp FROM ${top_departments_trend}
    UNION ALL
    SELECT 'mix', unnest(['base_pay', 'total_benefits', 'overtime']), department, 0,
        unnest([base_pay, total_benefits, overtime])
    FROM (FROM totals ORDER BY base_pay DESC, department LIMIT 5)
    UNION ALL (SELECT 'ranking', 'total', department, 0, total FROM totals ORDER BY total DESC, department LIMIT 10)
    UNION ALL SELECT 'box', unnest(['q1', 'median', 'q3']), department, 0, unnest(quartiles) FROM ${largest_boxes}
)
SELECT * FROM figures WHERE EXISTS (FROM shown)
