WITH headers AS (
    SELECT fiscal_year, fiscal_year AS layout, len(cells) AS width,
        unnest(cells) AS source_header, generate_subscripts(cells, 1) AS column_no
    FROM (SELECT fiscal_year, header_line AS line FROM raw_files), ${csv_cells}
)
SELECT * FROM ${named_headers}
