WITH fields AS (SELECT *, clean_name IN ('name', 'department', 'job_title') AS is_key FROM ${raw_pay_fields})
SELECT
    make_timestamp(epoch_us(received_at))::DATE AS received_day,
    fiscal_year,
    count(DISTINCT src_row) AS row_count,
    count(DISTINCT src_row) FILTER (is_key AND (missing OR trimmed = '')) AS missing_key_rows,
    count(DISTINCT src_row) FILTER (NOT is_key AND clean_name <> 'notes' AND NOT missing AND amount IS NULL)
        AS unreadable_rows
FROM fields
GROUP BY ALL
