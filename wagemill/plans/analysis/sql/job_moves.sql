WITH unambiguous AS (
    SELECT * FROM ${wide_rows} WHERE name <> '' QUALIFY count(*) OVER (PARTITION BY name, fiscal_year) = 1
)
SELECT later.name, later.fiscal_year,
    earlier.department AS from_department, earlier.job_title AS from_title,
    later.department AS to_department, later.job_title AS to_title,
    CASE WHEN from_title = to_title THEN 'department' WHEN from_department = to_department THEN 'title' ELSE 'both' END
        AS move_kind,
    (later.total_comp - earlier.total_comp)::DECIMAL(17, 2) AS comp_change
FROM unambiguous later
JOIN unambiguous earlier ON earlier.name = later.name AND earlier.fiscal_year = later.fiscal_year - 1
WHERE from_department <> to_department OR from_title <> to_title
