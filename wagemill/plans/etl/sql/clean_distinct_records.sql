WITH fields AS ${raw_pay_fields}
SELECT min(src_row) AS src_row, * EXCLUDE (src_row, extras), count(*) AS copies
FROM ${cleaned_records}
GROUP BY ALL
