WITH loadable AS ${loadable_rows}
SELECT 'departments' AS dimension, department AS member, min(src_row) AS member_id,
    min(src_row) AS first_src_row, count(*) AS row_count
FROM loadable GROUP BY department
UNION ALL
SELECT 'job_titles', job_title, min(src_row), min(src_row), count(*) FROM loadable GROUP BY job_title
UNION ALL
SELECT 'fiscal_years', fiscal_year::VARCHAR, fiscal_year, min(src_row), count(*) FROM loadable GROUP BY fiscal_year
