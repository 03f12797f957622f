-- One row per record and key of a sound page.
WITH records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM ${sound_pages}
), headers AS (
    SELECT * EXCLUDE (record), (page_id, position) AS layout,
        unnest(json_keys(record)) AS source_header,
        generate_subscripts(json_keys(record), 1) AS column_no,
        unnest(json_extract_string(record, '$.*')) AS field
    FROM records
)
SELECT * FROM ${named_headers}
