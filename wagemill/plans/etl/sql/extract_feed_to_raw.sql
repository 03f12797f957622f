SELECT fiscal_year, resource_id, record_no, source_header, field AS field_value
FROM ${scanned_fields}
WHERE field <> '' AND source_header <> 'fiscal_year'
