WITH shown AS ${rows_in_range}
SELECT
    department,
    len(sorted) AS row_count,
    least(q1, list_min(list_filter(sorted, lambda comp: comp >= low_fence)))::DOUBLE AS whisker_low,
    q1::DOUBLE AS q1,
    median::DOUBLE AS median,
    q3::DOUBLE AS q3,
    greatest(q3, list_max(list_filter(sorted, lambda comp: comp <= high_fence)))::DOUBLE AS whisker_high
FROM ${largest_boxes}
