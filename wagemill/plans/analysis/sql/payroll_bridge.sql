WITH wide AS ${wide_rows}
SELECT
    fiscal_year,
    department,
    count(*) FILTER (earlier IS NULL) AS joiners,
    count(*) FILTER (later IS NULL) AS leavers,
    count(later - earlier) AS stayers,
    coalesce(sum(earlier), 0) AS prior_comp,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS joiner_comp,
    coalesce(sum(earlier) FILTER (later IS NULL), 0) AS leaver_comp,
    coalesce(sum(later - earlier), 0) AS stayer_change,
    coalesce(sum(later), 0) AS current_comp
FROM (SELECT employee_id, department, fiscal_year, total_comp AS later FROM wide)
FULL JOIN (SELECT employee_id, department, fiscal_year + 1 AS fiscal_year, total_comp AS earlier FROM wide)
    USING (employee_id, department, fiscal_year)
WHERE fiscal_year IN (SELECT fiscal_year FROM wide INTERSECT SELECT fiscal_year + 1 FROM wide)
GROUP BY ALL
