WITH fields AS ${line_fields},
kept AS (SELECT min(src_row) AS src_row, * EXCLUDE (src_row) FROM ${cleaned_records} GROUP BY ALL)
SELECT * EXCLUDE (notes, extras) REPLACE (
    coalesce(name, '') AS name, coalesce(department, '') AS department, coalesce(job_title, '') AS job_title
)
FROM kept
