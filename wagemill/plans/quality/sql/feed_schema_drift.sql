WITH used AS (
    SELECT fiscal_year, clean_name, min(source_header) AS source_header, count(DISTINCT layout) AS records
    FROM ${page_fields}
    GROUP BY ALL
), expected AS (
    SELECT DISTINCT clean_name,
        unnest((SELECT list(DISTINCT fiscal_year) FROM ${sound_pages} WHERE record_count > 0)) AS fiscal_year
    FROM used
)
SELECT fiscal_year, clean_name, source_header, coalesce(records, 0) AS record_count, CASE
    WHEN source_header IS NULL AND lag(source_header) OVER history IS NULL THEN 'absent'
    WHEN source_header IS NULL THEN 'dropped'
    WHEN lag(fiscal_year) OVER history IS NULL THEN 'first'
    WHEN lag(source_header) OVER history IS NULL THEN 'added'
    WHEN lag(source_header) OVER history = source_header THEN 'same'
    ELSE 'respelled'
END AS drift
FROM expected LEFT JOIN used USING (fiscal_year, clean_name)
WINDOW history AS (PARTITION BY clean_name ORDER BY fiscal_year)
