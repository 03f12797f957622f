WITH counted AS (
    SELECT clean_name, titled, field, count(*) AS uses
    FROM ${raw_pay_fields}
    WHERE clean_name IN ('department', 'job_title') AND NOT missing
    GROUP BY ALL
)
SELECT clean_name AS field_name, titled AS clean_value, sum(uses)::BIGINT AS row_count, count(*) AS spellings,
    first(field ORDER BY uses DESC, field) AS top_spelling, max(uses) AS top_count
FROM counted
GROUP BY ALL
