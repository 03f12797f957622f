WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM feed_pages WHERE http_status = 200
)
SELECT page_id, fiscal_year, resource_id, page_skip,
    json_extract(page, '$.value[*]') AS records, len(records) AS record_count
FROM parsed
WHERE json_type(page) = 'OBJECT'
    AND coalesce(json_type(page, '$.value'), 'NULL') IN ('NULL', 'ARRAY')
    AND record_count <= 1000
    AND list_has_all(['OBJECT'], json_type(page, '$.value[*]'))
    AND NOT list_has_any(['OBJECT', 'ARRAY'], json_type(page, '$.value[*].*'))
