WITH wide AS ${wide_rows}
SELECT 'department' AS option_kind, department AS option_value,
    (row_number() OVER (ORDER BY department))::INT AS option_no, option_no <= 4 AS is_default
FROM wide GROUP BY department
UNION ALL
SELECT 'year', fiscal_year::VARCHAR, (row_number() OVER (ORDER BY fiscal_year))::INT, false
FROM wide GROUP BY fiscal_year
