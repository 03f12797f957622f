SELECT *
FROM ${rows_in_range}
WHERE department IN (SELECT DISTINCT department FROM ${wide_rows} ORDER BY department LIMIT 4)
