SELECT * FROM ${wide_rows} WHERE total_comp BETWEEN 0 AND 500000
