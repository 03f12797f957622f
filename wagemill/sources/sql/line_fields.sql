-- One row per field of a well-formed line of raw_lines, with its readings.
WITH cells AS (
    SELECT src_row, fiscal_year, len(cells) AS width,
        unnest(cells) AS field, generate_subscripts(cells, 1) AS column_no
    FROM (SELECT src_row, fiscal_year, csv_line AS line FROM raw_lines), ${csv_cells}
)
SELECT * FROM cells JOIN ${file_columns} USING (fiscal_year, width, column_no), ${field_readings}
