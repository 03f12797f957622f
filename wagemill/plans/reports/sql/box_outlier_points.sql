WITH shown AS ${rows_in_range}
SELECT fact_id, name, department, fiscal_year, total_comp,
    CASE WHEN total_comp < low_fence THEN 'low' ELSE 'high' END AS side
FROM shown JOIN ${largest_boxes} USING (department)
WHERE total_comp NOT BETWEEN low_fence AND high_fence
