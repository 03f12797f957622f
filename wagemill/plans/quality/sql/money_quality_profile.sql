WITH amounts AS (
    SELECT *, NOT missing AND amount IS NULL AS is_unreadable,
        count(*) OVER (PARTITION BY fiscal_year, clean_name, field) AS uses
    FROM ${raw_pay_fields}
    WHERE clean_name NOT IN ('name', 'department', 'job_title', 'notes')
)
SELECT
    fiscal_year,
    clean_name AS amount_name,
    count(*) FILTER (missing) AS missing,
    count(amount) AS parsed,
    count(*) FILTER (is_unreadable) AS unreadable,
    count(*) FILTER (amount < 0) AS negative,
    count(*) FILTER (abs(amount) >= 10000000000) AS too_large,
    first(field ORDER BY uses DESC, field) FILTER (is_unreadable) AS top_unreadable
FROM amounts
GROUP BY fiscal_year, clean_name
