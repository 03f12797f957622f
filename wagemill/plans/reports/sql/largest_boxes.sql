-- The boxes of the four highest spending departments in `shown`, which the enclosing query defines.
SELECT *
FROM (
    SELECT department, list(total_comp ORDER BY total_comp) AS sorted
    FROM shown
    GROUP BY department
    ORDER BY sum(total_comp) DESC, department
    LIMIT 4
), ${box_of}
