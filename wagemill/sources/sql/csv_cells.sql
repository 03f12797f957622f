-- The unquoted `cells` of the CSV record `line` in the enclosing query; null if it is no such record.
SELECT CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
        lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    )
END AS cells
