WITH RECURSIVE passes AS (
    SELECT department, 0 AS rounds, count(*) AS n, list(total_comp ORDER BY total_comp) AS sorted
    FROM ${wide_rows}
    GROUP BY department
    UNION ALL
    SELECT department, rounds + 1, n,
        list_filter(sorted, lambda comp: comp BETWEEN low_fence AND high_fence) AS kept
    FROM passes, ${box_of}
    WHERE len(kept) < len(sorted)
)
SELECT department, rounds, len(sorted) AS rows_kept, n - len(sorted) AS rows_removed,
    sorted[1] AS min_kept, sorted[-1] AS max_kept, list_avg(sorted) AS avg_kept
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY department)
