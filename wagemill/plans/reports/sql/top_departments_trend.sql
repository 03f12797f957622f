WITH wide AS ${wide_rows}
SELECT fiscal_year, department, sum(total_comp) AS total_comp
FROM wide
WHERE department IN (SELECT department FROM wide GROUP BY department ORDER BY sum(total_comp) DESC, department LIMIT 5)
GROUP BY ALL
