WITH checked AS ${checked_rows},
facts AS (
    SELECT src_row
    FROM checked
    WHERE file_id NOT IN (SELECT file_id FROM checked WHERE verdict <> 'ok')
    QUALIFY row_number() OVER (PARTITION BY name, department, job_title, fiscal_year ORDER BY file_id, src_row) = 1
)
SELECT
    file_id,
    count(*) AS rows_read,
    count(*) FILTER (verdict <> 'ok') AS bad_rows,
    min(src_row) FILTER (verdict <> 'ok') AS first_bad_row,
    CASE WHEN bad_rows = 0 THEN 'committed' ELSE 'rolled_back' END AS status,
    count(facts.src_row) AS facts_added
FROM checked
LEFT JOIN facts USING (src_row)
GROUP BY file_id
