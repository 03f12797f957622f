WITH used AS ${dim_lookups},
stored AS (
    SELECT 'departments' AS dimension, name AS member, id AS stored_id FROM departments
    UNION ALL SELECT 'job_titles', title, id FROM job_titles
    UNION ALL SELECT 'fiscal_years', year::VARCHAR, year FROM fiscal_years
)
SELECT *, stored_id AS member_id FROM stored
UNION ALL
SELECT dimension, member, NULL, CASE
    WHEN dimension = 'fiscal_years' THEN member_id
    ELSE (SELECT coalesce(max(stored_id), 0) FROM stored WHERE stored.dimension = used.dimension)
        + 1 + first_src_row - (SELECT min(first_src_row) FROM used)
END
FROM used ANTI JOIN stored USING (dimension, member)
