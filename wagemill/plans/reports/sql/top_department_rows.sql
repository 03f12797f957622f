SELECT *
FROM ${wide_view}
WHERE total_comp BETWEEN 0 AND 500000
    AND department IN (SELECT department FROM ${top_ten_departments} WHERE place <= 4)
