-- The fields of the records of completely scanned resources.
SELECT fiscal_year, resource_id, page_skip + position AS record_no, source_header, clean_name, field
FROM ${page_fields}
JOIN ${feed_scan_status} USING (fiscal_year, resource_id)
WHERE status = 'complete' AND page_skip BETWEEN 0 AND records_read AND page_skip % 1000 = 0
    AND page_id IN (SELECT page_id FROM ${newest_pages})
