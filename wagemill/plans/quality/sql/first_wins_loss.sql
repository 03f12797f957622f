WITH compared AS (
    SELECT *, row_number() OVER earliest = 1 AS kept, amounts IS DISTINCT FROM first(amounts) OVER earliest AS differs
    FROM ${loadable_rows}
    WINDOW earliest AS (PARTITION BY name, department, job_title, fiscal_year ORDER BY src_row)
)
SELECT name, department, job_title, fiscal_year,
    min(src_row) AS kept_src_row,
    count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (differs) AS differing_rows,
    (sum(total_comp) FILTER (kept))::DECIMAL(17, 2) AS kept_comp,
    sum(total_comp) FILTER (NOT kept) AS dropped_comp
FROM compared
GROUP BY ALL
HAVING count(*) > 1
