-- The rows of `headers`, which the enclosing query defines, with their snake and clean names.
WITH snake AS (
    SELECT *, lower(trim(regexp_replace(
        regexp_replace(source_header, '[^A-Za-z0-9\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'),
        '[\t-\r\x1c-\x1f\x85\p{Z}]+', '_', 'g'), '_')) AS snake_name
    FROM headers
)
SELECT *, CASE
    WHEN column_no = min(column_no) FILTER (starts_with(snake_name, 'job_title')) OVER (PARTITION BY layout)
        THEN 'job_title'
    WHEN snake_name = 'fiscalyear' THEN 'fiscal_year'
    WHEN snake_name = 'defined_contribution_plan_contributions_city_paid' THEN 'defined_contribution_city_paid'
    WHEN snake_name = 'retirement_contributions_normal_cost_city_paid' THEN 'retirement_contributions_city_paid'
    ELSE snake_name
END AS clean_name
FROM snake
