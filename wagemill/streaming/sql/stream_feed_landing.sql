WITH filled AS (SELECT page_id, count(*) AS fields FROM ${page_fields} WHERE field <> '' GROUP BY page_id)
SELECT fiscal_year, resource_id, page_skip, page_id, record_count, coalesce(fields, 0) AS filled_fields
FROM ${newest_pages} LEFT JOIN filled USING (page_id)
