-- Quartiles at position n * p - 0.5, and the fences, of the list `sorted` in the enclosing query.
SELECT
    list_transform(
        list_transform([0.25, 0.50, 0.75], lambda p: greatest(0, least(len(sorted) * p - 0.5, len(sorted) - 1))),
        lambda place: sorted[floor(place)::INT + 1]
            + (place % 1)::DECIMAL(3, 2) * (sorted[ceil(place)::INT + 1] - sorted[floor(place)::INT + 1])
    )::DECIMAL(30, 4)[] AS quartiles,
    quartiles[1] AS q1,
    quartiles[2] AS median,
    quartiles[3] AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence
