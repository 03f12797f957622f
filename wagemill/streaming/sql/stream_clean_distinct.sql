SELECT * EXCLUDE (src_row, copies) FROM ${clean_distinct_records}
